"""Stepping through one bounded block of role commands inside a task.

No join can replace this per-row Python: a request's id depends on how many earlier requests were accepted,
which depends on earlier approvals, which name requests by their ids.
"""

import sys
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

from rollvault.functions.checks import ACCEPTED
from rollvault.plans.commands import APPROVAL, DENIAL
from rollvault.policy import ROLES, ALLOWED_ROLE_UPGRADES, WRITE_PERMISSIONS

# Ship this module's code with the tasks, so that executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Record = dict[str, Any]

STEP_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("cmd_id", "block", "request_id", "nth_in_block", "user_id")
    ]
    + [(name, pa.string()) for name in ("actor_role", "requested_role", "outcome")]
)


class _BlockState:
    """What has changed since the block began. Each command brings along the state before that."""

    def __init__(self):
        self.granted: dict[int, str] = {}
        self.opened: dict[int, Record] = {}
        self.decided: set[int] = set()

    def step(self, command: Record) -> Record:
        role = self.granted.get(command["actor_user_id"], command["actor_role"])
        if (
            not command["actor_exists"]
            or role not in WRITE_PERMISSIONS[command["operation"]]
        ):
            result = {"outcome": "role_denied"}
        elif not command["well_typed"]:
            result = {"outcome": "bad_payload"}
        elif command["operation"] == "request_role":
            result = self._submit(command, role)
        else:
            result = self._decide(command)
        return {
            "cmd_id": command["cmd_id"],
            "block": command["block"],
            "actor_role": role,
            **result,
        }

    def _submit(self, command: Record, role: str) -> Record:
        if command["requested_role"] not in ALLOWED_ROLE_UPGRADES[role]:
            return {"outcome": "invalid_role"}
        if command["reason_outcome"] != ACCEPTED:
            return {"outcome": command["reason_outcome"]}
        nth = len(self.opened) + 1
        request = self.opened[command["last_id"] + nth] = {
            "user_id": command["actor_user_id"],
            "requested_role": command["requested_role"],
            "removed_at": command["actor_removed_at"],
        }
        return {
            "outcome": ACCEPTED,
            "request_id": command["last_id"] + nth,
            "nth_in_block": nth,
            **request,
        }

    def _decide(self, command: Record) -> Record:
        request_id = command["request_id"]
        approves = command["operation"] == "approve_request"
        request = self.opened.get(request_id, command["pending_request"])
        if request is None or request_id in self.decided:
            return {"outcome": "not_pending"}
        if (
            request["removed_at"] is not None
            and request["removed_at"] < command["cmd_id"]
        ):
            return {"outcome": "not_pending"}
        if approves and request["requested_role"] not in ROLES:
            return {"outcome": "invalid_role"}
        self.decided.add(request_id)
        if approves:
            self.granted[request["user_id"]] = request["requested_role"]
        return {
            "outcome": APPROVAL if approves else DENIAL,
            "request_id": request_id,
            **request,
        }


def step_through(block: pa.Table) -> pa.Table:
    """One row of ``STEP_SCHEMA`` for each command of a block, applied in order."""
    state = _BlockState()
    steps = [state.step(command) for command in block.sort_by("cmd_id").to_pylist()]
    return pa.Table.from_pylist(steps, STEP_SCHEMA)
