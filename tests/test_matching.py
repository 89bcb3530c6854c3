"""Near names against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from ludex.operators import matching, normalize
from ludex.operators.ingest import match_metadata_by_name
from ludex.plans import ingest
from ludex.plans.common import tables
from tests.conftest import data_root


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _near(a: str, b: str) -> int | None:
    longer = max(len(a), len(b))
    if 5 * abs(len(a) - len(b)) > longer:
        return None
    distance = _distance(a, b)
    return distance if 5 * distance <= longer else None


def test_near_names_equal_all_pairs(spark):
    rng = random.Random(8)
    names = ["", "a", "fez", "fe", "lost tower", "last tower", "tower lost", "été à é", "漢字漢字漢"]
    while len(names) < 160:  # made-up names, each changed a little from an earlier one
        name = list(rng.choice(names[3:]) if rng.random() < 0.85 else rng.choices("abcd é", k=rng.randint(1, 40)))
        for _ in range(rng.randint(1, 2)):
            at = rng.randint(0, len(name))
            name[at:at + rng.randint(0, 1)] = rng.choices("abé ", k=rng.randint(0, 2))
        names.append("".join(name))
    left, right = names[::2] + ["a"], names[1::2] + names[:20]
    frames = [spark.createDataFrame([(n,) for n in some], "form string") for some in (left, right)]
    expected = {(a, b, _near(a, b)) for a in left for b in right if _near(a, b) is not None}
    found = [tuple(r) for r in matching.near_names(*frames).collect()]
    assert len(expected) > 100 and len(found) == len(set(found)) and set(found) == expected


def test_segments_of_names_are_not_sent_to_all_tasks(spark):
    names = spark.createDataFrame([("lost tower",), ("last tower",)], "form string")
    plan = matching.near_names(names, names)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_proposed_records_equal_all_pairs(spark):
    for folder in ("sf0.001", "odd"):
        data = f"{data_root()}/{folder}"
        games, responses = tables(spark, data, "games", "api_responses")
        exact = {r.app_id for r in match_metadata_by_name(games, responses).collect()}
        records = {tuple(r) for r in normalize.metadata_records(responses).collect()}

        def form(name):
            return re.sub(" +", " ", name.strip(" ").lower())

        forms = {(i, text, form(text)) for i, text in records}
        best = {}
        for game in games.where("name IS NOT NULL").collect()[:150]:
            for i, text, other in forms if game.app_id not in exact else ():
                distance = _near(form(game.name), other)
                if distance is not None:
                    key = (game.app_id, i, game.name)
                    best[key] = min(best.get(key, (distance, text)), (distance, text))
        kept = {r.app_id for r in games.where("name IS NOT NULL").collect()[:150]}
        found = {(r.app_id, r.external_id, r.name): (r.distance, r.record_name)
                 for r in ingest.fuzzy_metadata_match(spark, data).collect() if r.app_id in kept}
        assert found == best
