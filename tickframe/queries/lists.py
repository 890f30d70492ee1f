"""Jobs and reports for user edits to the watchlist and the ignore list."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import list_edits
from tickframe.operators.series import Series
from tickframe.plans.lists import edit_lists
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.lists import Lists
from tickframe.workspace import materialize


def _load_list_changes(inputs: Inputs) -> Series:
    members = list_edits.initial_members(inputs.watchlist(), inputs.ignore_list())
    return list_edits.list_changes(members, inputs.list_edits())


LIST_EVENTS_SQL = r"""
SELECT 'watchlist' AS list_name, symbol AS ticker, 'add' AS op, min(list_position) AS place FROM watchlist GROUP BY ALL
UNION ALL BY NAME
SELECT 'ignore' AS list_name, ticker, 'add' AS op, min(list_position) AS place FROM ignore_list GROUP BY ALL
UNION ALL BY NAME
SELECT * FROM (
    SELECT DISTINCT * REPLACE (upper(regexp_replace(ticker, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS ticker)
    FROM list_edits WHERE list_name IN ('watchlist', 'ignore') AND op IN ('add', 'remove')
) WHERE ticker <> ''
"""

LIST_CHANGES_SQL = f"""
FROM ({LIST_EVENTS_SQL})
QUALIFY op <> lag(op, 1, 'remove') OVER (PARTITION BY list_name, ticker ORDER BY edited_at NULLS FIRST, edit_id)
"""

EDITED_LISTS_SQL = f"""
SELECT list_name, ticker,
    row_number() OVER (PARTITION BY list_name ORDER BY edited_at NULLS FIRST, edit_id, place)::INT AS position,
    edited_at AS added_at
FROM (
    FROM ({LIST_CHANGES_SQL})
    QUALIFY row_number() OVER (PARTITION BY list_name, ticker ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
) WHERE op = 'add'
"""


def list_edit_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Apply users' add and remove requests to both lists, save the lists and append to their history."""
    inputs = Inputs(spark, data_dir)
    return edit_lists(
        Lists(inputs, Lake.open(spark, output_root)), inputs.list_edits()
    ).drop("source", "mentions")


CHANGE_HISTORY_SQL = f"""
SELECT edit_id, list_name, ticker,
    CASE list_name || ' ' || op WHEN 'watchlist add' THEN 'enabled' WHEN 'watchlist remove' THEN 'disabled'
        WHEN 'ignore add' THEN 'ignored' ELSE 'un-ignored' END AS action,
    edited_at, row_number() OVER (PARTITION BY list_name ORDER BY edited_at DESC, edit_id DESC) AS position
FROM ({LIST_CHANGES_SQL}) WHERE edit_id IS NOT NULL
"""


def list_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of list edits, newest first, excluding no-ops."""
    return list_edits.list_change_history(
        _load_list_changes(Inputs(spark, data_dir)).to_frame()
    )


MEMBERSHIP_PERIODS_SQL = f"""
SELECT list_name, ticker, (count(*) FILTER (op = 'add') OVER edits)::INT AS period_no, edited_at AS valid_from,
    lead(edited_at) OVER edits AS valid_to
FROM ({LIST_CHANGES_SQL})
WINDOW edits AS (PARTITION BY list_name, ticker ORDER BY edited_at NULLS FIRST, edit_id) QUALIFY op = 'add'
"""


def list_membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive membership periods (SCD Type 2) per list and ticker from the edit log."""
    return list_edits.membership_periods(_load_list_changes(Inputs(spark, data_dir)))


QUOTES_WHILE_WATCHED_SQL = f"""
SELECT ticker, period_no, valid_from, valid_to, count(quote_id) AS quote_count,
    first(price ORDER BY quoted_at, quote_id) AS first_price, last(price ORDER BY quoted_at, quote_id) AS last_price,
    (last_price / first_price - 1) * 100 AS return_pct
FROM ({MEMBERSHIP_PERIODS_SQL}) LEFT JOIN stock_quotes ON symbol = ticker AND price > 0
    AND quoted_at >= coalesce(valid_from, '-infinity') AND quoted_at < coalesce(valid_to, 'infinity')
WHERE list_name = 'watchlist' GROUP BY ticker, period_no, valid_from, valid_to
"""


def quotes_while_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's quote count and price change per watchlist membership period."""
    inputs = Inputs(spark, data_dir)
    periods = materialize(list_edits.membership_periods(_load_list_changes(inputs)))
    return list_edits.quotes_while_watched(periods, inputs.quotes())
