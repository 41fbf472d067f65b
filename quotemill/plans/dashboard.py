"""Queries for a price dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators import serving
from quotemill.operators.layouts import require_columns, standardize_columns
from quotemill.plans.prices import price_table
from quotemill.schemas import FEATURE_COLUMNS, FEATURE_KEY, FEATURE_SCHEMA, FEATURES
from quotemill.sources.tables import empty_table
from quotemill.sources.warehouse import Warehouse


class Dashboard:
    """A read-only view of the warehouse as of construction time.

    Each method returns one DataFrame, so a page computes only what it shows. Without a feature table,
    histories have null features and the latest features are empty.
    """

    def __init__(self, warehouse: Warehouse):
        self._prices = standardize_columns(price_table(warehouse, row_ids=True))
        require_columns(self._prices, "ticker", "close")
        self.has_features = warehouse.exists(FEATURES)
        features = (
            warehouse.read(FEATURES)
            if self.has_features
            else empty_table(warehouse.spark, FEATURE_SCHEMA)
        )
        self._features = features.select(*FEATURE_KEY, *FEATURE_COLUMNS)

    def latest_date(self) -> DataFrame:
        return serving.latest_date(self._prices)

    def tickers(self) -> DataFrame:
        return serving.list_tickers(self._prices).orderBy("position")

    def latest_prices(self) -> DataFrame:
        """Get closes and returns on the price table's latest date, sorted by ticker."""
        return serving.sort_for_display(serving.latest_prices(self._prices))

    def latest_features(self) -> DataFrame:
        """Get the features on the feature table's own latest date, sorted by ticker."""
        return serving.sort_for_display(serving.filter_to_latest_date(self._features))

    def latest_day(self) -> DataFrame:
        """Get the latest prices joined with the features stored for the same date."""
        features = self._features.filter(
            F.col("date") == serving.last_day(self._prices)
        )
        return serving.history_for_display(
            serving.latest_prices(self._prices), features
        )

    def history(self) -> DataFrame:
        """Get every price row with its return and stored features, sorted by ticker and date."""
        return serving.history_for_display(self._prices, self._features)

    def ticker_history(self, ticker: str) -> DataFrame:
        """Get :meth:`history` for one ticker. The filter is pushed down to both table scans."""
        ticker_filter = F.col("ticker") == ticker
        # The table key allows one feature row per ticker and calendar day, which bounds the broadcast size.
        features = F.broadcast(self._features.filter(ticker_filter))
        return serving.history_for_display(self._prices.filter(ticker_filter), features)
