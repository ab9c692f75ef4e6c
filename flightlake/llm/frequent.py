"""Select the most frequent entries of a frequency table without a global sort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Filter rows by their count ``n``, using the lowest threshold that keeps at most ``limit`` rows.

    Thresholds are log-spaced about 13% apart, so the histogram collected to the driver has at most 350 rows.
    """
    bucket = floor(log("n") * 8)
    total_rows = 0
    for bucket_id, row_count in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        total_rows += row_count
        if total_rows > limit:
            return counts.filter(bucket > bucket_id)
    return counts
