"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has at most one opening system turn, then user and
assistant turns in pairs. Each turn is kept, given another role or deleted, and
empty turns can be inserted, so that the total cost is least. Of equally cheap
repairs, the one with the ASCII-least edit letters (``D I K R``) counts.

A Viterbi search reads the turns in order. It keeps one best edit sequence per
state, and these survivors share their beginnings in a tree of back pointers.
Every node counts what refers to it. Once all survivors descend from one node,
the edits up to it are final: they are handed on and forgotten. Memory
therefore holds only what is still open, and ties are still decided on the
whole open part of both sequences.

Turns with equal text are found by a separate join on digests. One task reads a
conversation in order, because its digest covers it from start to end, but
holds neither its turns nor the set of texts seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The turn that must follow in each state if it is no system turn.
FOLLOWING = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
COMPLETE = (START, ASSISTANT)
# Any state can follow every other one's best ending at this extra cost: insert one turn and delete a system turn.
# A survivor that is dearer than the cheapest by more can't win, not even by a tie.
WORST_DETOUR = INSERT_COST + DELETE_COST
LEGAL_PAIRS = {"su", "ua", "au"}
# What a missing role or text counts as.
MISSING = " "
WHITE_SPACE, SENTENCE_ENDS = " \t\n\v\f\r", ".!?"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

SUMMARY_TYPE = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
EDIT_ROWS = 10_000
EDIT_TYPE = "conv_id long, place long, edit string, turn long, role string, text string"


class Edit:
    """A node of the tree: one edit, the edit before it, and how many edits and survivors refer to it."""

    __slots__ = ("before", "letter", "row", "depth", "after", "held")

    def __init__(self, before: Edit | None, letter: str, row: tuple | None):
        self.before, self.letter, self.row = before, letter, row
        self.depth = before.depth + 1 if before else 0
        self.after: list[Edit] = []
        self.held = 0
        if before:
            before.after.append(self)


def _release(edit: Edit) -> None:
    """Take one reference away, and with the last one the edit and all that only led to it."""
    edit.held -= 1
    while not edit.held and not edit.after and edit.before:
        edit.before.after.remove(edit)
        edit = edit.before


def _comes_first(a: tuple[Edit, str], b: tuple[Edit, str]) -> bool:
    """Whether the letters up to ``a`` (an edit and the letter after it) are less than those up to ``b``."""
    (x, last_x), (y, last_y) = a, b
    letters_x, letters_y = [last_x], [last_y]
    while x is not y:
        if x.depth >= y.depth:
            letters_x.append(x.letter)
            x = x.before
        else:
            letters_y.append(y.letter)
            y = y.before
    return letters_x[::-1] < letters_y[::-1]


class Repair:
    """Finds the cheapest repair of one conversation; ``emit(letter, row)`` gets its edits in order."""

    def __init__(self, emit: Callable[[str, tuple | None], None]):
        self._emit = emit
        self._root = Edit(None, "", None)
        self._root.held = 1
        self._survivors = self._with_inserts({START: (0, self._root)})

    def _step(self, options: list[tuple[int, int, Edit, str, tuple | None]], known: dict) -> dict:
        """The best of ``known`` and of ``options (state, cost, before, letter, row)`` for each state."""
        best = {state: (cost, edit.before, edit.letter, None, edit) for state, (cost, edit) in known.items()}
        for state, cost, before, letter, row in options:
            now = best.get(state)
            if now is None or cost < now[0] or cost == now[0] and _comes_first((before, letter), (now[1], now[2])):
                best[state] = (cost, before, letter, row, None)
        chosen = {}
        for state, (cost, before, letter, row, edit) in best.items():
            if edit is None:
                edit = Edit(before, letter, row)
                edit.held = 1
            chosen[state] = (cost, edit)
        for state, (_, edit) in known.items():
            if chosen[state][1] is not edit:
                _release(edit)
        return chosen

    def _with_inserts(self, survivors: dict) -> dict:
        """``survivors`` after up to two inserted turns; a third would only repeat a state."""
        for _ in range(2):
            options = []
            for state, (cost, edit) in survivors.items():
                following, role = FOLLOWING[state]
                if following not in survivors or cost + INSERT_COST <= survivors[following][0]:
                    options.append((following, cost + INSERT_COST, edit, INSERT, (None, role, "")))
            if not options:
                break
            survivors = self._step(options, survivors)
        return survivors

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        """Take in the next turn."""
        options, extra = [], TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, edit) in self._survivors.items():
            options.append((state, cost + DELETE_COST, edit, DELETE, None))
            if fault in (BLANK, DUPLICATE):
                continue
            kept = NEXT.get((state, role[:1]))
            if kept is not None:
                options.append((kept, cost + extra, edit, KEEP, (turn, role, text)))
            following, new_role = FOLLOWING[state]
            options.append((following, cost + extra + REROLE_COST, edit, REROLE, (turn, new_role, text)))
        before, found = self._survivors, self._step(options, {})
        for _, edit in before.values():
            _release(edit)
        self._survivors = self._with_inserts(found)
        limit = min(cost for cost, _ in self._survivors.values()) + WORST_DETOUR
        for state in [state for state, (cost, _) in self._survivors.items() if cost > limit]:
            _release(self._survivors.pop(state)[1])
        self._hand_on()

    def _hand_on(self) -> None:
        """Emit the edits that all survivors share."""
        root = self._root
        while len(root.after) == 1 and not root.held:
            root = root.after[0]
            root.before = None
            self._emit(root.letter, root.row)
        self._root = root

    def close(self) -> int:
        """Emit all that is left, and return the cost."""
        best = None
        for state in COMPLETE:
            if state in self._survivors:
                cost, edit = self._survivors[state]
                if best is None or cost < best[0] or cost == best[0] and _comes_first((edit, ""), (best[1], "")):
                    best = (cost, edit)
        cost, edit = best
        path = []
        while edit is not self._root:
            path.append(edit)
            edit = edit.before
        for edit in reversed(path):
            self._emit(edit.letter, edit.row)
        return cost


class Conversation:
    """Reads one conversation's turns in order: counts its faults and repairs it."""

    def __init__(self, conv_id: int, on_edit: Callable[[str, tuple | None], None] | None = None):
        self.conv_id, self._on_edit = conv_id, on_edit
        self._faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self._illegal = self._distinct_turns = 0
        self._first_turn = self._turn = self._last_role = None
        # Digests of texts that stand at an earlier turn too, and of those read, both for the current turn only.
        self._earlier: set[tuple] = set()
        self._here: set[tuple] = set()
        self._letters, self._digest, self._empty = bytearray(), hashlib.sha256(), True
        self._repair = Repair(self._edited)

    def _edited(self, letter: str, row: tuple | None) -> None:
        self._letters += letter.encode()
        if row:
            self._digest.update(f"{'' if self._empty else chr(10)}{row[1]}:{row[2]}".encode())
            self._empty = False
        if self._on_edit:
            self._on_edit(letter, row)

    def _reach(self, turn: int | None) -> None:
        if turn != self._turn:
            self._earlier, self._here = set(), set()
            self._first_turn = turn if self._first_turn is None else self._first_turn
            self._distinct_turns += 1
            self._turn = turn

    def expect_repeat(self, turn: int | None, digest: tuple) -> None:
        """Say that rows at ``turn`` with this digest repeat one at an earlier turn."""
        self._reach(turn)
        self._earlier.add(digest)

    def add(self, turn: int | None, digest: tuple, role: str, text: str) -> None:
        self._reach(turn)
        visible, fault = text.rstrip(WHITE_SPACE), None
        if not visible:
            fault = BLANK
        elif digest in self._earlier or digest in self._here:
            fault = DUPLICATE
        elif visible[-1] not in SENTENCE_ENDS:
            fault = TRUNCATED
        self._here.add(digest)
        if fault:
            self._faults[fault] += 1
        if self._last_role is not None and self._last_role + role[:1] not in LEGAL_PAIRS:
            self._illegal += 1
        self._last_role = role[:1]
        self._repair.add(turn, role, text, fault)

    def close(self) -> tuple:
        """The row of ``SUMMARY_TYPE``."""
        cost = self._repair.close()
        gaps = self._turn - self._first_turn + 1 - self._distinct_turns if self._distinct_turns else 0
        return (self.conv_id, gaps, *self._faults.values(), self._illegal, cost, self._letters.decode(), self._digest.hexdigest())


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns by conversation and turn, with a marker before those whose role and text stand at an earlier turn."""
    text, role = F.coalesce("text", F.lit(MISSING)), F.coalesce("role", F.lit(MISSING))
    known = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.lit(True).alias("is_turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), role.alias("role"), text.alias("text"),
    )
    # Only ids and digests take part in the search for repeats.
    places = known.select("conv_id", "turn", "a", "b").distinct().withColumn("at", F.struct(F.col("turn").isNotNull(), F.col("turn")))
    firsts = places.groupBy("conv_id", "a", "b").agg(F.min("at").alias("first"), F.count("*").alias("turns")).where("turns > 1")
    later = places.join(firsts, ["conv_id", "a", "b"]).where("at > first")
    markers = later.select("conv_id", "turn", F.lit(False).alias("is_turn"), "a", "b", F.lit(None).alias("role"), F.lit(None).alias("text"))
    return known.unionByName(markers).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "is_turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch], on_edit=None) -> Iterator[Conversation | None]:
    """Each conversation once all its turns are read, and None after each batch."""
    current = None
    for batch in batches:
        for conv_id, turn, is_turn, a, b, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current
                current = Conversation(conv_id, on_edit and on_edit(conv_id))
            if is_turn:
                current.add(turn, (a, b), role, text)
            else:
                current.expect_repeat(turn, (a, b))
        yield None
    if current:
        yield current


def repair_summaries(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and the repaired text's digest.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A
    missing role or text counts as one blank, a missing turn number comes
    first, and rows with equal numbers are ordered by role and text. Rows
    without ``conv_id`` are left out.

    ``gaps`` counts the numbers missing between the first and the last turn.
    Each turn counts for its first fault only: ``blank``, ``duplicate`` (role
    and text stood earlier) or ``truncated`` (no sentence end). ``illegal`` counts
    neighbours whose roles cannot follow each other. ``repaired_sha256`` covers
    the lines ``role:text``. Ids of ``conversations`` without any turn get
    zeros and an empty repair.
    """

    def summarise(batches):
        names = [field.split()[0] for field in SUMMARY_TYPE.split(", ")]
        rows = []
        for conversation in _conversations(batches):
            if conversation:
                rows.append(conversation.close())
            elif rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    found = _ordered(turns).mapInArrow(summarise, SUMMARY_TYPE)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, "conv_id", "left").na.fill(0).na.fill(nothing)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits of every conversation in order: ``(conv_id, place, edit, turn, role, text)``.

    ``edit`` is ``K`` (kept), ``R`` (given another role), ``I`` (inserted) or ``D`` (deleted, without role and text).
    Without the deleted ones, the rows are the repaired conversation. See ``repair_summaries`` for missing values.
    """
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (f.split() for f in EDIT_TYPE.split(", "))])

    def list_edits(batches):
        rows: list[tuple] = []

        def collector(conv_id):
            place = iter(range(1 << 62))
            return lambda letter, row: rows.append((conv_id, next(place), letter, *(row or (None, None, None))))

        def taken():
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for conversation in _conversations(batches, collector):
            if conversation:
                conversation.close()
            if len(rows) >= EDIT_ROWS:
                yield taken()
        if rows:
            yield taken()

    return _ordered(turns).mapInArrow(list_edits, EDIT_TYPE)
