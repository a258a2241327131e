"""Write pages to WARC files with payload deduplication.

Duplicates are detected on a narrow table of digests. Revisit records are built from that table
alone, and the remaining pages are written by the tasks that read them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import string
import uuid
from collections.abc import Iterator
from itertools import chain, count
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import named
from tripcast.llm import storage
from tripcast.llm.batches import map_rows
from tripcast.llm.rows import min_by_id, row_key, text_or_empty, anti_join_keys
from tripcast.llm.warc_records import format_record
from tripcast.operators.skew import join_spread
from tripcast.sources import files

ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def write_warc(
    pages_df: DataFrame,
    path: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 1,
    file_bytes: int = 2**30,
    id_column: str = "page_id",
) -> None:
    """Write one WARC record per (id, url, html) row to the new directory ``path``.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among identical payloads of
    at least ``min_revisit_bytes``, the row with the smallest id becomes a response and the others
    become revisits of it. Null ids sort last, and rows with the same id and payload as a response
    are also responses. The id is stored in the ``Page-ID`` field. Characters outside printable
    ASCII in the id and URL are percent-encoded, and a null or empty URL becomes ``about:blank``.
    Each task rolls over to a new file after ``file_bytes``; ``gzip_level=None`` disables
    compression. ``_index`` lists the output files.
    """
    spark = pages_df.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    columns = named(id_column), text_or_empty("url"), payload
    payloads_df = pages_df.select(*columns).toDF("id", "url", "payload")
    revisits_df = files.checkpoint(_find_revisits(payloads_df, min_revisit_bytes))
    responses_df = anti_join_keys(
        payloads_df, row_key("id", "payload"), revisits_df.select("row").distinct()
    )
    records_df = responses_df.unionByName(
        revisits_df.drop("row"), allowMissingColumns=True
    )
    warc_date = captured_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    with files.publish(spark, files.qualify_path(spark, path)) as staging_dir:

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            serialized = (
                format_record(*_build_record(*row, warc_date), gzip_level)
                for row in rows
            )
            for file_index, first_record in zip(count(), serialized):
                file_name = (
                    f"{TaskContext.get().partitionId():06d}-{file_index:04d}{suffix}"
                )
                record_count = file_size = 0
                with storage.create(f"{staging_dir}/{file_name}") as stream:
                    for record in chain([first_record], serialized):
                        record_count, file_size = (
                            record_count + 1,
                            file_size + stream.write(record),
                        )
                        if file_size >= file_bytes:
                            break
                yield file_name, record_count, file_size

        index_df = map_rows(
            records_df, write_partition, "file string, records long, bytes long"
        )
        index_df.hint("rebalance").write.parquet(f"{staging_dir}/_index")


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return (row, id, url, original) for rows that duplicate the payload of a smaller id."""
    content_key = F.struct(
        F.sha2("payload", 256).alias("digest"), F.length("payload").alias("size")
    )
    eligible_df = df.filter(F.length("payload") >= min_bytes)
    key = row_key("id", "payload").alias("row")
    digests_df = files.checkpoint(
        eligible_df.select(key, "id", "url", content_key.alias("content"))
    )
    original = min_by_id(F.struct("id", "url", "content.digest", "content.size")).alias(
        "original"
    )
    originals_df = (
        digests_df.groupBy("content")
        .agg(original, F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates_df = join_spread(digests_df, originals_df, "content", "inner")
    return duplicates_df.filter("NOT id <=> original.id").select(
        "row", "id", "url", "original"
    )


def _build_record(
    page_id: object,
    url: str,
    payload: bytes | None,
    original: dict | None,
    warc_date: str,
) -> tuple[dict, bytes]:
    """Build the header fields and content block of a response, or of a revisit of ``original``."""
    digest = original["digest"] if original else hashlib.sha256(payload).hexdigest()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _percent_encode(url or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        ID_FIELD: None if page_id is None else _percent_encode(str(page_id)),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return fields, _HTTP_HEADER.format(len(payload)).encode() + payload
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _percent_encode(original["url"] or "about:blank"),
        "WARC-Refers-To-Date": warc_date,
    }
    return fields, _HTTP_HEADER.format(original["size"]).encode()


def _make_record_id(page_id: object, url: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest} {page_id} {url}').urn}>"


def _percent_encode(text: str) -> str:
    return quote(text, safe=string.punctuation)
