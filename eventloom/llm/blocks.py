"""Texts in blocks of bounded size, which several passes of one job share.

De-duplication of passages looks at the same texts more than once: to send out
their hashes, and to apply what comes back.  Both passes group by ``_block``
over the same partitioning, so Spark shuffles the texts once and reuses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.common import id_order

BLOCK_BYTES = 8 * 2**20


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(``_block, _id, doc_id, text``, number of blocks); the block is a hash of the row, so no id or source makes one large."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // block_bytes))
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n)).cast("int")
    return docs.select(block.alias("_block"), id_order(F.col("doc_id")).alias("_id"), "doc_id", "text").repartition(n, "_block"), n
