"""Detect missing pages in a *scan*, a single paginated pass through a listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hireloom.sources.pages import SCAN_KEY


def summarize_scans(pages_df: DataFrame) -> DataFrame:
    """Return ``expected_pages``, ``gaps``, ``complete``, ``runs`` and ``last_fetch`` for each scan.

    A gap is a range of missing pages from ``first`` to ``last``. ``runs`` lists the deliveries
    that contained any of the scan's pages.

    The page count can change during pagination, so the expected count comes from the first valid
    page fetched. A scan with no valid page has no expected count and is incomplete.

    A scan may have millions of pages, so its page numbers are never collected. Each valid page
    flags its own number as ``here`` and the next as ``after``. A number with exactly one of the two
    flags is a gap boundary, and only those are kept.
    """
    is_valid = "(reason IS NULL AND page >= 1)"
    flagged_df = pages_df.selectExpr(
        *SCAN_KEY,
        "struct(fetched_at, page_id, run_no) AS fetch",
        "if(reason IS NULL, struct(fetch, coalesce(page_count, 1) AS pages), NULL) AS announced",
        f"stack(2, page + 0L, {is_valid}, false, page + 1L, false, {is_valid}) AS (number, here, after)",
    )
    common_aggs = expr("min(announced) AS announced"), expr("max(fetch) AS fetch")
    page_numbers_df = flagged_df.groupBy(*SCAN_KEY, "number").agg(
        expr("bool_or(here) AS here"),
        expr("bool_or(after) AS after"),
        expr("collect_set(fetch.run_no) AS runs"),
        *common_aggs,
    )
    gaps_df = page_numbers_df.groupBy(*SCAN_KEY).agg(
        expr(
            "sort_array(collect_list(number) FILTER (WHERE after AND NOT here)) AS starts"
        ),
        expr(
            "sort_array(collect_list(number - 1) FILTER (WHERE here AND NOT after)) AS ends"
        ),
        expr("min(number) FILTER (WHERE after AND NOT here) - 1 AS first_run_end"),
        expr("bool_or(here AND number = 1) AS has_first"),
        expr("array_distinct(flatten(collect_set(runs))) AS runs"),
        *common_aggs,
    )
    # The first gap starts at 1 and may be empty. The last is bounded only by the expected page count.
    gap_end = "least(last, coalesce(announced.pages, 0))"
    gap_struct = f"struct(int(first) AS first, int({gap_end}) AS last)"
    gap_lambda = f"(first, last) -> if(first <= {gap_end}, {gap_struct}, NULL)"
    return gaps_df.selectExpr(
        *SCAN_KEY,
        "announced.pages AS expected_pages",
        f"array_compact(zip_with(array_prepend(starts, 1L), ends, {gap_lambda})) AS gaps",
        "coalesce(if(has_first, first_run_end, 0) >= announced.pages, false) AS complete",
        "runs",
        "fetch AS last_fetch",
    )
