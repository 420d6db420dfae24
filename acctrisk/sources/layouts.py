"""Header-to-column mappings for each kind of input file."""

from collections.abc import Sequence
from dataclasses import dataclass

from acctrisk.schema import EVENT_COLUMNS, TRANSFER_COLUMNS


@dataclass(frozen=True)
class Layout:
    """Column layout of an input file. ``spellings`` maps each column to its case-sensitive header aliases.

    If ``first_column_will_do`` is set, a missing column falls back to the first column.
    ``order_column`` names the column that stores the row order, if that order matters.
    """

    spellings: dict[str, tuple[str, ...]]
    first_column_will_do: bool = False
    order_column: str | None = None

    def position(self, column: str, header: Sequence[str]) -> int | None:
        """Return the zero-based index of the first header field that matches ``column``."""
        matches = (
            index for index, name in enumerate(header) if name in self.spellings[column]
        )
        return next(matches, 0 if self.first_column_will_do else None)


_COLUMNS_WITH_LOWERCASE_ALIAS = ("acct", "currency_type")

TRANSFERS = Layout({name: (name,) for name in TRANSFER_COLUMNS})
EVENTS = Layout(
    {
        name: (
            (name.upper(), name)
            if name in _COLUMNS_WITH_LOWERCASE_ALIAS
            else (name.upper(),)
        )
        for name in EVENT_COLUMNS
    },
    order_column="line_no",
)
ACCOUNT_LIST = Layout({"acct": ("acct", "ACCT")})
ROSTER = Layout(ACCOUNT_LIST.spellings, first_column_will_do=True, order_column="ord")

LAYOUTS_BY_FILE_KIND = {"transfers": TRANSFERS, "events": EVENTS, "roster": ROSTER}
