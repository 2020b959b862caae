"""Repair the structure of conversations at the lowest cost, with an audit of every edit.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn, or nothing at all.  Turns are kept, given another role, deleted
or inserted.  One pass over a conversation's turns holds the best way to each
possible end so far: its cost, its edits and the digest of the repaired text.
Edits are linked nodes that share their beginnings, so a turn adds a few nodes
whatever the length; texts are never held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
# What may follow each end of a conversation: nothing yet, a system, a user or an assistant turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
AUDIT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
TURNS = ["conv_id", "position", "role", "text", "edit"]
BATCH_CHARS = 2_000_000
BLANKS = " \t\n\r\x0b\x0c"
_FACTOR, _MODULUS = 1_000_003, (1 << 61) - 1


class Edits:
    """Strings of edits that share their beginnings.

    A string is the number of its last node.  A node is found by the rolling
    hash of its whole string; its parent and letter are compared too, and a
    collision tries the next hash, so equal strings always have equal numbers.
    Each node also knows one ancestor further up, at distances that double, so
    that the place where two strings part is found in logarithmic time.
    """

    def __init__(self) -> None:
        self.parent, self.letter, self.depth, self.hash, self.jump = [0], [""], [0], [1], [0]
        self.known: dict[int, int] = {}

    def add(self, node: int, letter: str) -> int:
        key = (self.hash[node] * _FACTOR + ord(letter)) % _MODULUS
        while (held := self.known.get(key)) is not None:
            if self.parent[held] == node and self.letter[held] == letter:
                return held
            key = (key + 1) % _MODULUS
        new, near = len(self.parent), self.jump[node]
        double = self.depth[node] - self.depth[near] == self.depth[near] - self.depth[self.jump[near]]
        self.known[key] = new
        self.parent.append(node)
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append(key)
        self.jump.append(self.jump[near] if double else node)
        return new

    def _lifted(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.jump[node] if self.depth[self.jump[node]] >= depth else self.parent[node]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether string ``a`` sorts before string ``b``."""
        least = min(self.depth[a], self.depth[b])
        x, y = self._lifted(a, least), self._lifted(b, least)
        if x == y:
            return self.depth[a] < self.depth[b]
        while self.parent[x] != self.parent[y]:
            further = self.jump[x] != self.jump[y]
            x, y = (self.jump[x], self.jump[y]) if further else (self.parent[x], self.parent[y])
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return "".join(reversed(letters))


class Repair:
    """The cheapest repair of the turns seen so far for each possible last role; the first in order among equals."""

    def __init__(self) -> None:
        self.edits = Edits()
        self.ways = {"": (0, 0, hashlib.sha256())}
        self._insert()

    def _offer(self, ways: dict, end: str, cost: int, node: int, letter: str, *digest) -> bool:
        held = ways.get(end)
        if held is not None and cost > held[0]:
            return False
        new = self.edits.add(node, letter)
        if held is not None and cost == held[0] and not self.edits.before(new, held[1]):
            return False
        ways[end] = cost, new, *digest
        return True

    def _insert(self) -> None:
        """Add turns without text wherever that gives a cheaper way to some last role."""
        changed = True
        while changed:
            changed = False
            for end, (cost, node, digest) in list(self.ways.items()):
                role = NEXT[end][-1]
                if self._offer(self.ways, role, cost + INSERT_COST, node, INSERT, digest):
                    self.ways[role] = *self.ways[role][:2], _extended(digest, end, ROLES[role], b"")
                    changed = True

    def turn(self, role: str, text: bytes, unfit: bool, truncated: bool) -> None:
        """Take in the next turn; an ``unfit`` one can only be deleted."""
        ways: dict = {}
        for end, (cost, node, digest) in self.ways.items():
            self._offer(ways, end, cost + DELETE_COST, node, DELETE, digest, None, None)
            if not unfit:
                kept = cost + TRUNCATED_COST * truncated
                if role[:1] and role[:1] in NEXT[end]:
                    self._offer(ways, role[:1], kept, node, KEEP, digest, end, role)
                other = NEXT[end][-1]
                self._offer(ways, other, kept + REROLE_COST, node, REROLE, digest, end, ROLES[other])
        self.ways = {e: (c, n, d if r is None else _extended(d, before, r, text)) for e, (c, n, d, before, r) in ways.items()}
        self._insert()

    def result(self) -> tuple[int, str, str]:
        """(cost, edits, digest of the repaired conversation)."""
        best = None
        for end in ("", "a"):
            way = self.ways.get(end)
            if way and (best is None or way[0] < best[0] or way[0] == best[0] and self.edits.before(way[1], best[1])):
                best = way
        return best[0], self.edits.text(best[1]), best[2].hexdigest()


def _extended(digest, end: str, role: str, text: bytes):
    """The digest of a conversation after one more ``role:text`` line."""
    new = digest.copy()
    new.update((b"\n" if end else b"") + role.encode() + b":")
    new.update(text)
    return new


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a partition that is sorted by conversation and turn."""
    kinds = (*[pa.int64()] * 7, pa.string(), pa.string())
    rows: list[tuple] = []
    for conversation, turns in groupby(_rows(batches), itemgetter(0)):
        repair, seen, last, before = Repair(), set(), None, None
        first, distinct, blank, duplicate, truncated, illegal = None, 0, 0, 0, 0, 0
        for _, number, role, text in turns:
            if number is not None and number != last:
                first, last, distinct = number if first is None else first, number, distinct + 1
            ending, data = text.rstrip(BLANKS)[-1:], text.encode()
            key = hashlib.blake2b(b"%d:" % len(role) + role.encode() + data, digest_size=16).digest()
            fault = "blank" if not ending else "duplicate" if key in seen else "truncated" if ending not in ".!?" else ""
            seen.add(key)
            blank, duplicate, truncated = blank + (fault == "blank"), duplicate + (fault == "duplicate"), truncated + (fault == "truncated")
            illegal += before is not None and before + role[:1] not in LEGAL
            before = role[:1]
            repair.turn(role, data, fault in ("blank", "duplicate"), fault == "truncated")
        gaps = last - first + 1 - distinct if distinct else 0
        cost, edits, digest = repair.result()
        rows.append((conversation, gaps, blank, duplicate, truncated, illegal, cost, edits, digest))
        if len(rows) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=AUDIT)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=AUDIT)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of each conversation, whose edits come before its turns."""
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
    rows: list[tuple] = []
    size = 0
    for conversation, turns in groupby(_rows(batches), itemgetter(0)):
        edits, end, position = iter(next(turns)[3]), "", 0
        for _, _, role, text in turns:
            for edit in edits:
                if edit != INSERT:
                    break
                end, position = NEXT[end][-1], position + 1
                rows.append((conversation, position, ROLES[end], "", edit))
            if edit != DELETE:
                end = role[:1] if edit == KEEP else NEXT[end][-1]
                position += 1
                rows.append((conversation, position, role if edit == KEEP else ROLES[end], text, edit))
                size += len(text)
            if size > BATCH_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=TURNS)
                rows, size = [], 0
        for edit in edits:
            end, position = NEXT[end][-1], position + 1
            rows.append((conversation, position, ROLES[end], "", edit))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=TURNS)


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    ``conversations`` needs conv_id, turn, role and text; other columns are
    ignored, and a null role or text counts as empty.  Turns are taken by number,
    those without one first, equal numbers by role and text.  A turn is blank,
    a duplicate (of an earlier turn with its role and text), truncated (it does
    not end in ``.``, ``!`` or ``?``) or sound.  Keeping a turn costs nothing,
    another role 3, deleting 4 and an inserted turn without text 3; blank and
    duplicate turns have to go, and a truncated one that stays costs 3 more.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours whose roles don't follow each other), cost, audit (the
    edits in order: K, R, D, I; the first in order among the cheapest) and
    repaired_sha256 of the repaired ``role:text`` lines.  An empty table gives an
    empty result.  One task reads a conversation's turns one by one and holds a
    few numbers for each, so a conversation may be longer than memory.
    """
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    dealt = _turns(conversations).repartition("conv_id")
    return dealt.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").mapInArrow(_audit, schema)


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position (from 1), role, text and edit (K, R or I).

    ``audits`` is the result of ``audit_conversations`` for the same turns.
    """
    edits = audits.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(_turns(conversations).withColumn("part", F.lit(1))).repartition("conv_id")
    rows = both.sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "text").select("conv_id", "turn", "role", "text")
    return rows.mapInArrow(_apply, "conv_id long, position long, role string, text string, edit string")
