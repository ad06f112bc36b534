"""Expressions that derive the state of a cleaned item and the category of a group of items.

=====  ===========  =====
State  Has account  Filed
=====  ===========  =====
1      yes          yes
2      yes          no
3      no           no
4      no           yes
=====  ===========  =====

A set of states is encoded as a bitmask. Masks merge with bitwise OR, so a group's category can be
computed with partial aggregation, and the masks of smaller groups roll up into larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingdesk.functions.common import as_column
from filingdesk.layout import CATEGORIES, MIXED

STATES = (1, 2, 3, 4)
STATE_COUNTS = tuple(f"n_t{state}" for state in STATES)


def has_account(account_no: Column | str = "account_no") -> Column:
    """Return whether an item has a collection account. Negative account numbers are valid."""
    return as_column(account_no) != 0


def has_filing_date(filing_date: Column | str = "filing_date") -> Column:
    """Return whether an item is filed, i.e. has any non-null filing date."""
    return as_column(filing_date).isNotNull()


def item_state(on_account: Column | None = None, filed: Column | None = None) -> Column:
    """Return the item state, 1 to 4. Omitted conditions are derived from the cleaned columns."""
    on_account = has_account() if on_account is None else on_account
    filed = has_filing_date() if filed is None else filed
    # Reference each condition once to avoid re-evaluating its parsing expressions.
    return F.lit([3, 4, 2, 1])[on_account.cast("int") * 2 + filed.cast("int")]


def aggregate_state_mask(state: Column | None = None) -> Column:
    """Aggregate a group's states into a bitmask. Null states are ignored."""
    state = item_state() if state is None else state
    return F.bit_or(F.call_function("shiftleft", F.lit(1), state))


def mask_has_state(state_mask: Column | str, state: int) -> Column:
    """Return whether the bitmask includes the given state."""
    return as_column(state_mask).bitwiseAND(1 << state) != 0


def category_from_mask(state_mask: Column | str) -> Column:
    """Map a bitmask to T1 to T4 for a single state, T5 for multiple states or null for none."""
    mask = as_column(state_mask)
    category = F.when(F.bit_count(mask) > 1, MIXED)
    for state, state_category in zip(STATES, CATEGORIES):
        category = category.when(mask == 1 << state, state_category)
    return category


def category_from_counts() -> Column:
    """Derive a row's category from ``n_items`` and the four state counts."""
    single_state_cases = [
        F.when(F.col(count_col) == F.col("n_items"), category)
        for count_col, category in zip(STATE_COUNTS, CATEGORIES)
    ]
    return F.coalesce(*single_state_cases, F.lit(MIXED))
