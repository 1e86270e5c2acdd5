"""Bot polls, landed mail lines and staffing against plain loops on made-up rows."""

import datetime as dt
import json
import math

import numpy as np
import pytest

from switchyard.operators.erlang import smallest_staff
from switchyard.plans.chat import chat_updates_from, poll_offsets_from


def poll(*ids, ok=True):
    return json.dumps({"ok": ok, "result": [{"update_id": i, "edited_message": {"text": "x"}} for i in ids]})


def test_offsets_equal_a_loop(spark):
    import random

    rng, responses, newest = random.Random(5), [], 100
    for _ in range(200):
        newest += rng.choice([0, 1, 1, 4])
        ids = [rng.randrange(max(1, newest - 5), newest + 1) for _ in range(rng.randrange(4))]
        responses.append(rng.choice([poll(*ids)] * 6 + [poll(*ids, ok=False), poll(*ids)[:-3], "", "null", poll(*ids) + ',0] junk', '{"ok":"true"}']))
    at = [dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(90)) for _ in responses]
    polls = spark.createDataFrame(list(zip(range(200), at, responses)), "poll_id long, fetched_at timestamp_ntz, response string")
    want, top = {}, None
    for when, i, text in sorted(zip(at, range(200), responses)):
        try:
            value = json.loads(text)
            state = "ok" if isinstance(value, dict) and value.get("ok") is True else "failed"
        except ValueError:
            state = "malformed"
        ids = {u["update_id"] for u in value["result"]} if state == "ok" else set()
        offset = None if top is None else top + 1
        fresh = {i for i in ids if offset is None or i >= offset}
        want[i] = (i, state, offset, len(ids), len(fresh), min(fresh) - offset if fresh and offset is not None else 0)
        top = max(ids | ({top} if top is not None else set()), default=None)
    got = poll_offsets_from(polls.repartition(7)).collect()
    assert {r.poll_id: tuple(r) for r in got} == want and len(got) == 200


def test_text_behind_a_response_spoils_it(spark):
    good = json.dumps({"ok": True, "result": [{"update_id": 1, "message": {"text": "hi"}}]})
    texts = [good, good + ",0] junk", good + '] "', "[" + good, good + good]
    polls = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "poll_id long, response string")
    assert chat_updates_from(polls).count() == 1
    assert chat_updates_from(polls.where("poll_id > 0")).isEmpty()


def waiting_share(load, n):
    """Erlang's formula, from logarithms of its terms."""
    terms = [math.exp(k * math.log(load) - math.lgamma(k + 1) - n * math.log(load) + math.lgamma(n + 1)) for k in range(n)]
    top = n / (n - load)
    return top / (top + sum(terms))


@pytest.mark.parametrize("target,within", [(0.8, 20), (0.99, 0), (0.1, 300)])
def test_staff_equals_the_closed_formula(target, within):
    load, aht = np.array([0.001, 0.9, 1.0, 7.3, 40.0, 300.5]), np.array([60.0, 5, 200, 180, 300, 240])
    agents, level = smallest_staff(load, aht, target, within)
    for a, s, n, answered in zip(load, aht, agents, level):
        want = math.floor(a) + 1
        while 1 - waiting_share(a, want) * math.exp(-within * (want - a) / s) < target:
            want += 1
        assert n == want and math.isclose(answered, 1 - waiting_share(a, want) * math.exp(-within * (want - a) / s), rel_tol=1e-9)


def test_staff_of_a_very_large_load():
    agents, level = smallest_staff(np.array([20_000.0]), np.array([300.0]), 0.8, 20)
    assert 20_000 < agents[0] < 20_200 and level[0] >= 0.8
