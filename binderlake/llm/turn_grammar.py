"""Weighted CYK parsing of a conversation's roles under a repair grammar in Chomsky normal form.

A well-formed conversation is either empty, or an optional system turn followed by one or more user/assistant pairs.
A turn is encoded as its role's initial (``o`` for any other role), in upper case if it is truncated, or as ``x``
if it must be deleted. An *edit script* (the audit) has one letter per edit: Keep, Rerole, Delete and Insert.

A nonterminal derives spans of turns whose role transitions are all valid, and is named by their first and last role.
A span can be derived from any split into two parts. A long conversation can therefore be parsed in small charts whose
top cells become the leaves of further charts, giving the same result as a single chart over all turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

VALID_TRANSITIONS = ("su", "ua", "au")
OTHER_ROLE, UNUSABLE = "o", "x"

# Nonterminal for a span in which every turn is deleted.
_EMPTY_SYMBOL = ""
_SPAN_SYMBOLS = ("ss", "su", "sa", "uu", "ua", "au", "aa")
_START_SYMBOLS = (_EMPTY_SYMBOL, "sa", "ua")
_BINARY_RULES = (
    *(
        (left[0] + right[1], left, right)
        for left, right in product(_SPAN_SYMBOLS, _SPAN_SYMBOLS)
        if left[1] + right[0] in VALID_TRANSITIONS
    ),
    *((symbol, symbol, _EMPTY_SYMBOL) for symbol in _SPAN_SYMBOLS),
    *((symbol, _EMPTY_SYMBOL, symbol) for symbol in _SPAN_SYMBOLS),
    (_EMPTY_SYMBOL, _EMPTY_SYMBOL, _EMPTY_SYMBOL),
)

# Parsing time per turn is quadratic in the chart width.
CHART_WIDTH = 8
_MAX_CACHED_SPANS = 50_000

# Maps each nonterminal to its minimum (cost, edit script) for a span. Scripts with the same span and cost are never
# prefixes of each other, so a span's minimum script is the concatenation of its parts' minimum scripts.
Cell = dict[str, tuple[int, str]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for a truncated turn that is not deleted. Keeping a turn is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )


class RepairParser:
    """CYK chart parser that caches the cells of short spans, which most conversations share."""

    def __init__(self, costs: EditCosts, width: int = CHART_WIDTH):
        self._width = width
        self._inserted: Cell = {"uu": (costs.insert, "I"), "aa": (costs.insert, "I")}
        delete_cell: Cell = {_EMPTY_SYMBOL: (costs.delete, "D")}
        self._leaves = {UNUSABLE: self._closed(delete_cell)}
        for role, is_truncated in product(f"sua{OTHER_ROLE}", (False, True)):
            truncation_cost = costs.truncated * is_truncated
            cell = delete_cell | dict.fromkeys(
                self._inserted, (costs.rerole + truncation_cost, "R")
            )
            if role != OTHER_ROLE:
                cell[role + role] = (truncation_cost, "K")
            self._leaves[role.upper() if is_truncated else role] = self._closed(cell)
        self._spans = dict(self._leaves)

    def parse(self, turns: str) -> Cell:
        """Parse one or more turns and return the cell that spans them."""
        if len(self._spans) > _MAX_CACHED_SPANS:
            self._spans = dict(self._leaves)
        return self.join([self._fill(self._spans, span) for span in self._cut(turns)])

    def join(self, cells: Sequence[Cell]) -> Cell:
        """Merge the cells of one or more consecutive spans into a single cell."""
        while len(cells) > 1:
            cells = [
                self._fill(
                    {
                        range(index, index + 1): leaf
                        for index, leaf in enumerate(leaves)
                    },
                    range(len(leaves)),
                )
                for leaves in self._cut(cells)
            ]
        return cells[0]

    def _cut(self, items: Sequence) -> list[Sequence]:
        return [
            items[start : start + self._width]
            for start in range(0, len(items), self._width)
        ]

    def _fill(self, chart: dict[Sequence, Cell], full_span: Sequence) -> Cell:
        """Fill a chart bottom-up from its existing length-one cells and return the cell for ``full_span``."""
        if full_span not in chart:
            for length in range(2, len(full_span) + 1):
                for start in range(len(full_span) - length + 1):
                    if (span := full_span[start : start + length]) not in chart:
                        splits = (
                            (chart[span[:split]], chart[span[split:]])
                            for split in range(1, length)
                        )
                        chart[span] = self._closed(_relax_cell({}, splits))
        return chart[full_span]

    def _closed(self, cell: Cell) -> Cell:
        """Return the closure of a cell under inserting turns at either end of its span."""
        while (
            relaxed := _relax_cell(
                cell, [(self._inserted, cell), (cell, self._inserted)]
            )
        ) != cell:
            cell = relaxed
        return cell


def get_min_cost_repair(cell: Cell) -> tuple[int, str]:
    """Return the minimum cost and edit script for a whole conversation, breaking ties by ASCII order."""
    return min(cell[symbol] for symbol in _START_SYMBOLS if symbol in cell)


def _relax_cell(cell: Cell, splits: Iterable[tuple[Cell, Cell]]) -> Cell:
    best = dict(cell)
    for left_cell, right_cell in splits:
        for head, left, right in _BINARY_RULES:
            if left in left_cell and right in right_cell:
                candidate = (
                    left_cell[left][0] + right_cell[right][0],
                    left_cell[left][1] + right_cell[right][1],
                )
                if head not in best or candidate < best[head]:
                    best[head] = candidate
    return best
