"""Jobs that search the exported index, and rebuild or repair it from the transaction table."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.schemas import TEXT_COLUMNS
from tillstream.search import browse, maintenance
from tillstream.search.json_requests import execute_json_requests
from tillstream.search.relevance import search_bm25
from tillstream.sources import tables
from tillstream.storage import materialize, resolve_output_dir, generate_unique_name

FACET_COLUMNS = (
    "product_category",
    "product_brand",
    "currency",
    "payment_method",
    "customer_id",
)
PRODUCT_SEARCHES = ("copper kettle", "lantern", "folding oak easel")
# Requests are compiled into a single query plan, which limits how many can run at once.
MAX_REQUESTS = 1000


def search_preview(
    spark: SparkSession, data_dir: str, size: int = browse.PAGE_SIZE
) -> DataFrame:
    """Return the first page of the index and the total document count."""
    return browse.get_first_page(tables.index_documents(spark, data_dir), size)


def search_filtered(
    spark: SparkSession,
    data_dir: str,
    currency: str = "EUR",
    payment_methods: tuple[str, ...] = ("card", "wallet"),
    min_amount: float = 100.0,
    since: datetime = datetime(2024, 9, 1, tzinfo=UTC),
    before: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Return paginated payments filtered by currency, method, minimum amount and date range."""
    condition = (
        (col("currency") == currency)
        & col("payment_method").isin(*payment_methods)
        & (col("total_amount") >= min_amount)
        & (col("transaction_date") >= since)
        & (col("transaction_date") < before)
    )
    documents = _load_documents(
        spark, data_dir, ["currency", "payment_method", "customer_id"]
    )
    return browse.paginate_hits(documents, condition)


def search_ranked_text(
    spark: SparkSession, data_dir: str, searches: tuple[str, ...] = PRODUCT_SEARCHES
) -> DataFrame:
    """Run full-text searches on product names, with BM25 relevance scores."""
    documents = _load_documents(spark, data_dir, ["product_name"])
    return search_bm25(documents, "product_name", searches)


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facet counts for the top ten values of each filter field."""
    return browse.compute_facets(
        _load_documents(spark, data_dir, FACET_COLUMNS), FACET_COLUMNS
    )


def search_any_request(
    spark: SparkSession, data_dir: str, request: str = ""
) -> DataFrame:
    """Run a JSON request, or all saved ones, with filters, phrases, fuzzy matching and counts."""
    request_bodies = {"request": request}
    if not request:
        saved_requests = tables.read_search_requests(spark, data_dir).take(
            MAX_REQUESTS + 1
        )
        if len(saved_requests) > MAX_REQUESTS:
            raise ValueError(f"At most {MAX_REQUESTS} requests can be answered at once")
        request_bodies = {
            str(request_id): body for request_id, body in sorted(saved_requests)
        }
    return execute_json_requests(
        _load_documents(spark, data_dir, TEXT_COLUMNS), request_bodies
    )


def reindex_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the transaction table as bulk request files, and compute control totals from them."""
    path = f"{resolve_output_dir(spark, output_dir)}/reindex-{generate_unique_name()}"
    maintenance.export_all(
        tables.read_transaction_history(spark, data_dir, spread=True), path
    )
    return maintenance.summarize_export(spark, path)


def index_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the index with the transaction table, and write the requests that repair it."""
    history = tables.read_transaction_history(spark, data_dir)
    index = tables.index_documents(spark, data_dir, spread=True)
    repairs = materialize(maintenance.find_repairs(history, index))
    maintenance.export_repairs(
        repairs,
        f"{resolve_output_dir(spark, output_dir)}/repair-{generate_unique_name()}",
    )
    return repairs.select("doc_id", "action", "differing_fields")


def _load_documents(
    spark: SparkSession, data_dir: str, texts: Sequence[str]
) -> DataFrame:
    return browse.parse_documents(
        tables.index_documents(spark, data_dir, spread=True), texts
    )
