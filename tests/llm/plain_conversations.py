"""Row-by-row reference implementation of conversation repair, with no search bound or state machine."""

import hashlib
import heapq
import re
from itertools import groupby, pairwise


def find_min_cost_repair(turns):
    """Return (cost, audit, repaired turns) for the cheapest valid repair, by best-first search on (cost, audit)."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        edits = [(2, "I", [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            role, text, defect = turns[position]
            edits.append((3, "D", []))
            if defect in (None, "truncated"):
                edits.append((bool(defect), "K", [(role, text)]))
                edits += [
                    (2 + bool(defect), "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op_code, new_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op_code,
                    position + (op_code != "I"),
                    (*repaired, *new_turns),
                ),
            )


def build_report(conv_id, rows):
    """Build the repair report for one conversation from (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns, seen = [], set()
    for _, role, text in rows:
        chars = re.findall(r"[^\x20\x09-\x0D]", text)
        checks = {
            "blank": not chars,
            "duplicate": (role, text) in seen,
            "truncated": chars and chars[-1] not in ".!?",
        }
        turns.append(
            (role, text, next((defect for defect in checks if checks[defect]), None))
        )
        seen.add((role, text))
    cost, audit, repaired = find_min_cost_repair(turns)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            defect: sum(turn[2] == defect for turn in turns)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest(),
    }


def build_reports(rows):
    """Build one repair report per conversation from (conv_id, turn, role, text) rows."""
    conversations = groupby(
        sorted(rows, key=lambda row: repr(row[0])), lambda row: row[0]
    )
    return [
        build_report(conv_id, [row[1:] for row in conv_rows])
        for conv_id, conv_rows in conversations
    ]
