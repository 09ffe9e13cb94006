"""Build search requests, measure crawl coverage and export the latest search results."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.crawl.cards import extract_cards, records, limit_arrow_batch_size
from pricetrail.operators.joins import bloom_might_contain
from pricetrail.schemas import LISTING_COLUMNS, LISTINGS_SCHEMA
from pricetrail.sources.csv_files import read_written_csv, write_csv
from pricetrail.sources.versions import get_current_folder, replacing
from pricetrail.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

SEARCH_URL = "https://shop.example/s?k="
DEFAULT_MAX_PAGES = 3


@dataclass(frozen=True)
class SearchReport:
    """Counts of distinct requested URLs, URLs with no successful fetch, and extracted records."""

    requests: int
    skipped_requests: int
    records: int


def _build_url_prefix(term: Column, search_url: str) -> Column:
    return F.concat(F.lit(search_url), F.translate(term, " ", "+"), F.lit("&page="))


def build_request_urls(terms: DataFrame, search_url: str = SEARCH_URL) -> DataFrame:
    """Build one request row per term and page. Spaces become '+'; nothing else is URL-encoded."""
    last_page = F.coalesce("max_pages", F.lit(DEFAULT_MAX_PAGES))
    url_prefix = _build_url_prefix(F.col("search_term"), search_url)
    return (
        terms.filter(F.col("search_term").isNotNull() & (last_page >= 1))
        .withColumn("page_no", F.explode(F.sequence(F.lit(1), last_page)))
        .select("term_id", "page_no", "search_term")
        .withColumn("url", F.concat(url_prefix, "page_no"))
    )


def _aggregate_by_url(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Aggregate requests and fetches per URL. The union avoids a join, and no HTML is shuffled."""
    is_failed = F.col("html").isNull()
    fetches = pages.select(
        "url",
        is_failed.alias("failed"),
        F.when(~is_failed, F.struct("fetched_at", "page_id")).alias("success"),
    )
    return (
        fetches.unionByName(requests.select("url"), allowMissingColumns=True)
        .groupBy("url")
        .agg(
            F.count_if(F.col("failed").isNull()).alias("request_count"),
            F.count("failed").alias("fetch_count"),
            F.count_if("failed").alias("failed_count"),
            F.max("success").alias("last_success"),
        )
    )


def compute_crawl_coverage(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each requested or fetched URL as `unrequested`, `missing`, `failed` or `fetched`."""
    status = (
        F.when(F.col("request_count") == 0, "unrequested")
        .when(F.col("fetch_count") == 0, "missing")
        .when(F.col("last_success").isNull(), "failed")
        .otherwise("fetched")
    )
    return _aggregate_by_url(requests, pages).select(
        "url",
        status.alias("status"),
        "request_count",
        "fetch_count",
        "failed_count",
        F.col("last_success.fetched_at").alias("last_success_at"),
    )


def get_pending_urls(coverage_df: DataFrame) -> DataFrame:
    """Return the missing or failed URLs from `compute_crawl_coverage` for the next crawl."""
    return coverage_df.filter(F.col("status").isin("missing", "failed")).select(
        "url", "status"
    )


def search(
    pages: DataFrame,
    term: str | None,
    max_pages: int | None = None,
    search_url: str = SEARCH_URL,
) -> tuple[DataFrame, SearchReport]:
    """Return one search's records in page and card order, plus a report. Nothing is fetched.

    Each page up to the limit is read from its latest stored fetch with a non-null body. Pages
    without one are skipped and counted. A null term or a limit below 1 requests no pages. The
    term's URLs share a prefix, which allows predicate pushdown, and only the selected fetches are
    parsed.
    """
    page_limit = DEFAULT_MAX_PAGES if max_pages is None else max_pages
    term_col = F.lit(term).cast("string")
    url = F.col("url")
    url_prefix = _build_url_prefix(term_col, search_url)
    page_no = F.substring_index(url, "=", -1).try_cast("int")
    fetches = pages.withColumns({"page_no": page_no, "search_term": term_col}).filter(
        url.startswith(url_prefix)
        & (url == F.concat(url_prefix, "page_no"))
        & F.col("page_no").between(1, page_limit)
        & F.col("html").isNotNull()
    )
    latest_page_id = F.max(F.struct("fetched_at", "page_id"))["page_id"].alias(
        "page_id"
    )
    latest_ids_df = materialize(
        fetches.groupBy("page_no").agg(latest_page_id).select("page_id")
    )
    with limit_arrow_batch_size(pages.sparkSession):
        valid_df = records(
            extract_cards(fetches.join(latest_ids_df, "page_id", "left_semi")),
            "page_no",
        )
        records_df = materialize(
            valid_df.select("page_no", "card_no", *LISTING_COLUMNS)
        )
    request_count = 0 if term is None else max(page_limit, 0)
    report = SearchReport(
        request_count, request_count - latest_ids_df.count(), records_df.count()
    )
    log.info("Searched for %r: %s", term, report)
    return records_df.orderBy("page_no", "card_no"), report


def save_search(found: DataFrame, path: str) -> None:
    """Save the records returned by `search` as CSV, replacing the previous export at `path`."""
    with replacing(found.sparkSession, path) as folder:
        write_csv(found.select(*LISTING_COLUMNS), folder)


def export_searches(
    terms: DataFrame, pages: DataFrame, path: str, search_url: str = SEARCH_URL
) -> SearchReport:
    """Export records from the latest successful fetch of each request URL for `terms` to CSV.

    Page IDs are selected first. A Bloom filter on those IDs prefilters the scan so that few extra
    pages are parsed, and a semi join on the records removes false positives. No HTML is shuffled.
    """
    spark = pages.sparkSession
    urls = _aggregate_by_url(build_request_urls(terms, search_url), pages).filter(
        F.col("request_count") > 0
    )
    with scratch_scope(), replacing(spark, path) as folder:
        latest_ids_df = materialize(urls.select("last_success.page_id"))
        candidates_df = pages.filter(
            bloom_might_contain(F.col("page_id"), latest_ids_df)
        )
        with limit_arrow_batch_size(spark):
            records_df = materialize(records(extract_cards(candidates_df)))
        write_csv(
            records_df.join(latest_ids_df, "page_id", "left_semi").select(
                *LISTING_COLUMNS
            ),
            folder,
        )
        request_count, fetched_count = latest_ids_df.agg(
            F.count("*"), F.count("page_id")
        ).first()
        record_count = read_written_csv(spark, folder, LISTINGS_SCHEMA).count()
    report = SearchReport(request_count, request_count - fetched_count, record_count)
    log.info("Exported %s: %s", path, report)
    return report


def read_search_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export written to `path` by `export_searches` or `save_search`."""
    return read_written_csv(spark, get_current_folder(spark, path), LISTINGS_SCHEMA)
