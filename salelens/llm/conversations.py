"""Repair of the turn structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant
turns in pairs, none of them blank, repeated or cut off.  The repair keeps
turns, gives them another role, deletes them or inserts empty ones.

The least cost from every turn and state to the end comes from dynamic
programming.  Turns and states are then the nodes of a graph whose arcs are
the edits that keep to that cost.  Each node points along the arc with the
least letter.  Doubling the pointers ranks the nodes by their next 1, 2, 4, ...
letters: nodes of equal rank have the same audit, so each different audit is
read out once, again by doubled pointers, without walking turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.session import ScratchTables

SPACE = " \t\n\x0b\f\r"
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may be given or inserted in each state: a user turn, or an assistant turn after one.
FORCED = np.array([USER, USER, ASSISTANT, USER])
#: State after keeping a turn with another role, a system, a user or an assistant turn (-1: not allowed).
AFTER = np.array([[-1, SYSTEM, USER, -1], [-1, -1, USER, -1], [-1, -1, -1, ASSISTANT], [-1, -1, USER, -1]])
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
FAR = 1 << 40
#: Edits in alphabetical order.
LETTERS = np.frombuffer(b"DIKR", np.uint8)
#: Turns whose audits are read at once, and turns of one conversation handled together.
CHUNK, BLOCK = 50_000, 16_384


def with_inserts(cost: np.ndarray) -> np.ndarray:
    """Costs from each state when turns may be inserted first; more than two never help."""
    for _ in range(2):
        cost = np.minimum(cost, INSERT_COST + cost[:, FORCED])
    return cost


def edit_costs(later: np.ndarray, role: np.ndarray, faulty: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost of deleting, keeping and re-roling turns in each state, given the costs ``later`` after them."""
    kept_in = AFTER[:, role].T
    extra = (TRUNCATED_COST * cut + FAR * faulty)[:, None]
    keep = np.where(kept_in < 0, FAR, np.take_along_axis(later, np.maximum(kept_in, 0), 1)) + extra
    return DELETE_COST + later, keep, REROLE_COST + later[:, FORCED] + extra


def least_costs(starts: np.ndarray, role: np.ndarray, faulty: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Least cost to the end from each state before each turn, and after the last turn of each conversation.

    Conversation ``c`` has the turns from ``starts[c]`` on; its costs begin at row ``starts[c] + c``.
    """
    sizes = np.diff(starts)
    costs = np.zeros((starts[-1] + len(sizes), 4), np.int64)
    costs[starts[1:] + np.arange(len(sizes))] = with_inserts(np.array([[0, FAR, FAR, 0]]))
    for back in range(1, int(sizes.max(initial=0)) + 1):
        of = np.flatnonzero(sizes >= back)
        turn = starts[of + 1] - back
        edits = edit_costs(costs[turn + of + 1], role[turn], faulty[turn], cut[turn])
        costs[turn + of] = with_inserts(np.minimum.reduce(edits))
    return costs


def read_audits(costs: np.ndarray, first: np.ndarray, sizes: np.ndarray, last: np.ndarray, state: np.ndarray,
                role: np.ndarray, faulty: np.ndarray, cut: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The least audit of each part of a conversation among those of least cost, and the state after it.

    Part ``i`` begins at row ``first[i]`` of ``costs`` in state ``state[i]`` and
    has ``sizes[i]`` turns; ``role``, ``faulty`` and ``cut`` describe the turns
    of all parts, end to end.  ``last`` marks parts that end a conversation.
    """
    ends = np.cumsum(sizes + 1) - 1
    begins = ends - sizes
    rows = np.arange(ends[-1] + 1) + np.repeat(first - begins, sizes + 1)
    cost, is_turn = costs[rows], np.ones(len(rows), bool)
    is_turn[ends] = False
    turns = np.flatnonzero(is_turn)
    arcs = np.full((4, len(rows), 4), FAR)  # cost by edit, row and state
    arcs[0][turns], arcs[2][turns], arcs[3][turns] = edit_costs(cost[turns + 1], role, faulty, cut)
    arcs[1] = INSERT_COST + cost[:, FORCED]
    arcs[1][ends[~last]] = FAR  # the next part decides about turns before its first
    best = arcs == cost
    going = best.any(0).ravel()
    letter = best.argmax(0)
    kept_in = np.full((len(rows), 4), -1)
    kept_in[turns] = AFTER[:, role].T
    state_after = np.choose(letter, [np.arange(4)[None], FORCED[None], kept_in, FORCED[None]])
    here = np.arange(len(rows))[:, None]
    jump = np.where(going, ((here + (letter != 1)) * 4 + state_after).ravel(), np.arange(4 * len(rows)))

    rank = np.where(going, 4 + letter.ravel(), np.arange(4 * len(rows)) % 4)
    length, jumps = going.astype(np.int64), [jump]
    while going[jump].any():
        _, rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)
        length, jump = length + length[jump], jump[jump]
        jumps.append(jump)
    nodes = begins * 4 + state
    _, one_of, which = np.unique(rank[nodes], return_index=True, return_inverse=True)
    chosen = nodes[one_of]
    until = np.cumsum(length[chosen])
    step = np.arange(until[-1]) - np.repeat(until - length[chosen], length[chosen])
    at = np.repeat(chosen, length[chosen])
    for bit, jump in enumerate(jumps):
        at = np.where(step >> bit & 1, jump[at], at)
    text = LETTERS[letter.ravel()[at]].tobytes()
    audits = [text[b - n:b] for b, n in zip(until, length[chosen])]
    return [audits[i] for i in which], jumps[-1][nodes] % 4


def repeated(starts: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """True for turns whose keys an earlier turn of the same conversation has."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((*keys, owner))
    same = np.ones(max(0, len(order) - 1), bool)
    for k in (owner, *keys):
        same &= k[order][1:] == k[order][:-1]
    out = np.zeros(len(order), bool)
    out[order[1:]] = same
    return out


def judge(conv: np.ndarray, turn: np.ndarray, numbered: np.ndarray, role: np.ndarray, blank: np.ndarray, cut: np.ndarray, *keys: np.ndarray) -> pa.RecordBatch:
    """Faults, least cost and audit of whole conversations, given their turns in order."""
    starts = np.concatenate([[0], np.flatnonzero(np.diff(conv)) + 1, [len(conv)]])
    sizes, count = np.diff(starts), lambda x: np.add.reduceat(x.astype(np.int64), starts[:-1])
    again = repeated(starts, *keys) & ~blank
    cut = cut & ~blank & ~again
    inner = np.ones(len(conv), bool)
    inner[starts[:-1]] = False
    before = np.roll(role, 1)
    legal = ((before == USER) & (role == ASSISTANT)) | ((role == USER) & ((before == SYSTEM) | (before == ASSISTANT)))
    new_number = numbered & ~(inner & np.roll(numbered, 1) & (np.roll(turn, 1) == turn))
    low = np.minimum.reduceat(np.where(numbered, turn, np.iinfo(np.int64).max), starts[:-1])
    high = np.maximum.reduceat(np.where(numbered, turn, np.iinfo(np.int64).min), starts[:-1])
    gaps = np.where(count(numbered) > 0, high - low + 1 - count(new_number), 0)

    costs = least_costs(starts, role, blank | again, cut)
    audits, state = [[] for _ in sizes], np.zeros(len(sizes), np.int64)
    for at in range(0, int(sizes.max()), BLOCK):
        of = np.flatnonzero(sizes > at)
        size = np.minimum(sizes[of] - at, BLOCK)
        begin = starts[of] + at
        rows = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        parts, state[of] = read_audits(costs, begin + of, size, sizes[of] == at + size, state[of], role[rows], (blank | again)[rows], cut[rows])
        for i, part in zip(of, parts):
            audits[i].append(part)
    found = {
        "conv_id": conv[starts[:-1]], "gaps": gaps, "blank": count(blank), "duplicate": count(again), "truncated": count(cut),
        "illegal": count(inner & ~legal), "cost": costs[starts[:-1] + np.arange(len(sizes)), START], "audit": [b"".join(a).decode() for a in audits],
    }
    return pa.record_batch([pa.array(v) for v in found.values()], list(found))


def _judge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge sorted turns; at most ``CHUNK`` turns and one conversation are held, a few bytes for each turn."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        turn = batch.column("turn")
        rest = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("role", "blank", "cut", "key", "key2")]
        new = [batch.column("conv_id").to_numpy(), turn.fill_null(0).to_numpy(), turn.is_valid().to_numpy(zero_copy_only=False), *rest]
        whole = int(np.searchsorted(new[0], new[0][-1]))
        if sum(len(h[0]) for h in held) + whole >= CHUNK and (whole or new[0][0] != held[-1][0][-1]):
            yield judge(*map(np.concatenate, zip(*held, [c[:whole] for c in new])))
            held, new = [], [c[whole:] for c in new]
        held.append(new)
    if held:
        yield judge(*map(np.concatenate, zip(*held)))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the repaired turns as they pass; the audit of a conversation comes before its turns."""
    names = {USER: "user", ASSISTANT: "assistant"}
    conv = audit = digest = None
    place = state = 0

    def add(role: str, text: str) -> None:
        digest.update(f"{chr(10) if state else ''}{role}:{text}".encode("utf-8", "replace"))

    def insert() -> None:
        nonlocal place, state
        while audit[place:place + 1] == "I":
            add(names[int(FORCED[state])], "")
            place, state = place + 1, int(FORCED[state])

    for batch in batches:
        done = []
        for row_conv, row_audit, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "audit", "role", "text"))):
            if row_audit is not None:
                if audit is not None:
                    insert()
                    done.append((conv, digest.hexdigest()))
                conv, audit, digest, place, state = row_conv, row_audit, hashlib.sha256(), 0, START
                continue
            insert()
            if audit[place] == "K":
                add(role, text)
                state = " sua".index(role[0])
            elif audit[place] == "R":
                add(names[int(FORCED[state])], text)
                state = int(FORCED[state])
            place += 1
        yield pa.record_batch([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "repaired_sha256"])
    if audit is not None:
        insert()
        yield pa.record_batch([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by number, nulls first, then by role and text.  A turn's
    first fault counts: blank, duplicate (an earlier turn has its role and
    text) or truncated (it does not end in ``.``, ``!`` or ``?``).  ``gaps``
    counts missing turn numbers, ``illegal`` neighbours whose roles do not
    follow each other.  ``audit`` has one letter for each edit, Keep, Rerole,
    Delete or Insert: the first in the alphabet among the cheapest.
    ``repaired_sha256`` is a checksum of the repaired ``role:text`` lines.

    A null role or text counts as empty; rows without a ``conv_id`` are left
    out.  A conversation of any length passes through one task as a stream,
    because its checksum has to; only some bytes for each turn stay in memory.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    coded = turns.repartition("conv_id").sortWithinPartitions(*order).select(
        "conv_id", "turn", role.alias("role"), (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut"),
        F.xxhash64("role", "text").alias("key"), F.hash("role", "text").alias("key2"))
    judged = ScratchTables(turns.sparkSession, "conversations").write(
        coded.mapInArrow(_judge_all, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"), "audits")
    lines = turns.unionByName(judged.select("conv_id", "audit"), allowMissingColumns=True)
    digests = (
        lines.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order[1:])
        .select("conv_id", "audit", "role", "text").mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    )
    return judged.join(digests, "conv_id")
