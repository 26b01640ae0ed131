"""Member versions equal a replay of the messages one by one."""

from __future__ import annotations

import json
import os

import pytest

from tests.conftest import data_root
from tidecast.plans.cdc import messages, route_changes
from tidecast.plans.members import member_versions


def replay(rows) -> set[tuple]:
    """(id, start offset, nickname, level, from, to, is current), times in epoch seconds."""
    live, done, seen = {}, [], set()
    for r in sorted(rows, key=lambda r: r.msg_offset):
        if (r.target != "shop_t_member" or r.op not in ("insert", "update", "delete") or r.id is None
                or r.msg_offset in seen):
            continue
        seen.add(r.msg_offset)
        old = live.get(r.id)
        if r.op == "delete":
            if live.pop(r.id, None):
                done.append((r.id, *old, r.ts, False))
            continue
        data = {k.lower(): v for k, v in r.data.items()}
        state = [data.get("nickname", old[1] if old else None), data.get("level", old[2] if old else None)]
        state[1] = int(state[1]) if state[1] is not None else None
        if old is None or state != [old[1], old[2]]:
            if old:
                done.append((r.id, *old, r.ts, False))
            live[r.id] = (r.msg_offset, *state, r.ts)
    return set(done) | {(i, *v, None, True) for i, v in live.items()}


def versions(routed) -> list[tuple]:
    rows = member_versions(routed).selectExpr("id", "start_offset", "nickname", "level", "unix_seconds(valid_from)",
                                              "unix_seconds(valid_to)", "is_current").collect()
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    routed = route_changes(messages(spark, os.path.join(data_root(), folder)))
    found = versions(routed)
    assert found and len(found) == len(set(found))
    assert set(found) == replay(routed.collect())


def test_deletes_repeats_and_missing_columns(spark):
    # made-up messages
    steps = [("insert", {"id": 1, "nickname": "Ona", "level": 2}), ("update", {"id": 1, "LEVEL": 3}),
             ("update", {"id": 1, "level": 3}), ("DELETE", {"id": 1}), ("delete", {"id": 1}),
             ("update", {"id": 1, "level": None}), ("update", {"id": 1, "nickname": "Ona"})]
    rows = [(n, json.dumps({"database": "shop", "table": "t_member", "type": op, "ts": 100 - n, "data": data}))
            for n, (op, data) in enumerate(steps)]
    routed = route_changes(spark.createDataFrame(rows + rows[:2], "msg_offset long, message string"))
    assert sorted(versions(routed)) == [
        (1, 0, "Ona", 2, 100, 99, False), (1, 1, "Ona", 3, 99, 97, False),
        (1, 5, None, None, 95, 94, False), (1, 6, "Ona", None, 94, None, True)]
