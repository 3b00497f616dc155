"""Derived web-archive records: metadata and plain text linked to the responses they come from."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.llm.texts import Block, with_text_results

# A comment, element or tag that never ends runs to the end of the page, as in a browser.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(
    r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|blockquote|pre)\b[^>]*(?:>|\Z)", re.I
)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*(?:>|\Z)")
_TITLE = re.compile(r"<title\b[^>]*(?:>|\Z)(.*?)(?:</title|\Z)", re.S | re.I)
_PAGE_TAG = re.compile(r"<html\b([^>]*)", re.I)
_LINK_TAG = re.compile(r"<a\b([^>]*)", re.I)
_LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_ADDRESS = re.compile(r"\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)


def plain_text(page: str) -> str:
    """The text that a page shows, a line for each block."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def page_language(page: str) -> str:
    """The language that the page itself declares, or nothing."""
    tag = _PAGE_TAG.search(page)
    declared = tag and _LANGUAGE.search(tag[1])
    return declared[1] if declared else ""


def page_links(page: str) -> list[str]:
    """The addresses that the page links to, in order."""
    found = map(_ADDRESS.search, _LINK_TAG.findall(page))
    return [html.unescape(x[1]) for x in found if x]


def digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(kind: str, date: str, uri: str, payload: str) -> str:
    """The same record always gets the same identifier, and each fetch of a page its own."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {date} {payload} {uri}')}>"


def responses(pages: DataFrame, date: str, page: str = "html") -> DataFrame:
    """Response records from fetched pages (url and the ``page`` column), with their identifiers and digests.

    ``date`` is the time of the fetch, as the records state it.  A missing page is an empty one.
    """
    body = F.coalesce(F.col(page).cast("string"), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"))
    return pages.withColumns({"text": body, "http_headers": http, "warc_date": F.lit(date)})


def _header(fields: dict[str, str | int]) -> str:
    return "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v != "") + "\r\n"


_DERIVED = (
    "response_id string, payload_digest string, metadata_id string, metadata_header string, metadata string,"
    " conversion_id string, conversion_header string, conversion string"
)


def derive_records(found: DataFrame, keep: list[str]) -> DataFrame:
    """For each response (url, text, http_headers, warc_date): a metadata and a conversion record.

    Both name the response they refer to, its address and date.  The metadata
    has the page's title, language and links, and the response's headers and digest;
    the conversion has the plain text.  Headers and blocks are kept apart; a record
    is its header, its block and two line ends.  Missing values count as empty.
    """

    facts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("url", "text", "http_headers", "warc_date")]
    source = found.withColumn("text", F.to_json(F.struct(*facts)))

    def derive(block: Block) -> dict:
        made: dict = {name.split()[0]: [] for name in _DERIVED.split(",")}
        for row in map(json.loads, block.texts()):
            uri, page = re.sub(r"[\r\n]+", " ", row["url"]).strip(), row["text"]
            payload = digest(page.encode("utf-8", "replace"))
            source_id = record_id("response", row["warc_date"], uri, payload)
            title = _TITLE.search(page)
            facts = [("title", plain_text(title[1]).replace("\n", " ") if title else ""), ("language", page_language(page))]
            facts += [("source-payload-digest", payload)]
            facts += [("source-header", line) for line in row["http_headers"].split("\r\n") if line]
            facts += [("outlink", x) for x in page_links(page)]
            blocks = {
                "metadata": "".join(f"{k}: {v}\r\n" for k, v in facts if v),
                "conversion": plain_text(page),
            }
            made["response_id"].append(source_id)
            made["payload_digest"].append(payload)
            for kind, text in blocks.items():
                data = text.encode("utf-8", "replace")
                name = record_id(kind, row["warc_date"], uri, payload)
                header = {
                    "WARC-Type": kind,
                    "WARC-Record-ID": name,
                    "WARC-Refers-To": source_id,
                    "WARC-Target-URI": uri,
                    "WARC-Date": row["warc_date"],
                    "WARC-Block-Digest": digest(data),
                    "Content-Type": "application/warc-fields" if kind == "metadata" else "text/plain; charset=utf-8",
                    "Content-Length": len(data),
                }
                made[f"{kind}_id"].append(name)
                made[f"{kind}_header"].append(_header(header))
                made[kind].append(text)
        return made

    return with_text_results(source, derive, _DERIVED, keep)


def record_bytes(header: Column, block: Column) -> Column:
    """A whole record as it stands in an archive file."""
    return F.concat(header, block, F.lit("\r\n\r\n")).cast("binary")


def derived_records(spark: SparkSession, location: str) -> DataFrame:
    """Metadata and conversion records of every page."""
    pages = spark.read.parquet(f"{location}/pages.parquet")
    return derive_records(responses(pages, "2026-01-01T00:00:00Z"), ["page_id", "url"])
