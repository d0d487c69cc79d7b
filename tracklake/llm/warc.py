"""Metadata and plain-text records derived from archived web responses.

The input are WARC response records.  Each gives a metadata record with its
HTTP status and headers, and, if it holds readable text, a conversion record
with the plain text.  Both name the response that they come from, its address,
date and payload digest, and the metadata names the conversion.  Record ids
follow from the response's id, so a task that runs again makes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from html import unescape

from pyspark.sql import DataFrame

DERIVED = (
    "response_id string, warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "content_type string, block_digest string, payload_digest string, source_digest_ok boolean, n_bytes long, record binary, problem string"
)

_UNSEEN = re.compile(r"<(?:(!)--|(script|style|head|template|noscript)\b)", re.I)
_UNSEEN_ENDS = {"!": re.compile("-->")} | {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "head", "template", "noscript")}
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|aside|hr|blockquote|pre|dd|dt)\b[^>]*>", re.I)
_TAG = re.compile(r"<(?:!|/?[a-zA-Z])[^>]*>")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """All visible text of a page, one block in a line."""
    seen, at, ends = [], 0, dict(_UNSEEN_ENDS)
    for begin in _UNSEEN.finditer(page):
        name = (begin[1] or begin[2]).lower()
        if begin.start() < at or name not in ends:
            continue
        if end := ends[name].search(page, begin.end()):
            seen.append(page[at : begin.start()])
            at = end.end()
        else:
            del ends[name]  # None of the later ones ends either.
    page = " ".join([*seen, page[at:]])
    # Beyond the last ">" no tag ends.
    tags = page.rfind(">") + 1
    text = _TAG.sub("", _BREAK.sub("\n", page[:tags])) + page[tags:]
    return "\n".join(line for part in unescape(text).split("\n") if (line := " ".join(part.split())))


def parse_fields(block: bytes) -> dict[str, str]:
    """Named fields of a header in order; a repeated name keeps all values."""
    fields: dict[str, str] = {}
    for line in block.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return fields


def lower_names(fields: dict[str, str]) -> dict[str, str]:
    """The fields by name in lower case, as names mean the same in any."""
    return {name.lower(): value for name, value in fields.items()}


def joined_chunks(data: bytes) -> bytes:
    """The body of a chunked response. Archives often store it joined already; then it stays as it is."""
    parts, at = [], 0
    try:
        while True:
            end = data.index(b"\r\n", at)
            size = int(data[at:end].partition(b";")[0], 16)
            if not size:
                return b"".join(parts)
            parts.append(data[end + 2 : end + 2 + size])
            at = end + 2 + size
            if data[at : at + 2] != b"\r\n":
                return data
            at += 2
    except ValueError:
        return data


def decoded(data: bytes, encoding: str) -> bytes | None:
    """The content of a response body; None if it can't be read."""
    try:
        if encoding in ("gzip", "x-gzip"):
            return gzip.decompress(data)
        if encoding == "deflate":
            return zlib.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None
    return data if encoding in ("", "identity") else None


def make_record(fields: dict[str, str], block: bytes) -> bytes:
    """A WARC record; its length and digest are added."""
    fields = fields | {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and block of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = parse_fields(head)
    return fields, rest[: int(lower_names(fields)["content-length"])]


def derive(record: bytes | None) -> list[dict]:
    """The derived records of one response, as rows of ``DERIVED``; a row with a ``problem`` if it can't be read."""
    try:
        fields, block = split_record(record)
        known = lower_names(fields)
        source, uri, date = (known[k] for k in ("warc-record-id", "warc-target-uri", "warc-date"))
        if known["warc-type"] != "response":
            raise ValueError(f"a {known['warc-type']} record")
        head, _, payload = block.partition(b"\r\n\r\n")
        status, _, head = head.partition(b"\r\n")
    except (AttributeError, KeyError, ValueError) as e:
        return [dict.fromkeys((f.split()[0] for f in DERIVED.split(", "))) | {"problem": f"{type(e).__name__}: {e}"}]
    headers = parse_fields(head)
    lower = lower_names(headers)
    own_digest = known.get("warc-payload-digest")
    payload_digest = digest(payload)
    ok = own_digest is None or own_digest == payload_digest

    content = joined_chunks(payload) if "chunked" in lower.get("transfer-encoding", "").lower() else payload
    content = decoded(content, lower.get("content-encoding", "").strip().lower())
    kind = lower.get("content-type", "").lower() if content is not None else ""
    charset = re.search(r"charset=[\"']?([\w-]+)", kind)
    name_of = lambda what: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source + what)}>"
    common = {"WARC-Target-URI": uri, "WARC-Date": date, "WARC-Refers-To": source, "WARC-Refers-To-Target-URI": uri, "WARC-Refers-To-Date": date}
    rows = []

    def add(warc_type: str, content_type: str, data: bytes, more: dict[str, str]) -> None:
        record = make_record({"WARC-Type": warc_type, "WARC-Record-ID": name_of(warc_type)} | common | more | {"Content-Type": content_type}, data)
        rows.append(
            {
                "response_id": source, "warc_type": warc_type, "record_id": name_of(warc_type), "refers_to": source, "target_uri": uri, "warc_date": date,
                "content_type": content_type, "block_digest": digest(data), "payload_digest": payload_digest, "source_digest_ok": ok, "n_bytes": len(record), "record": record, "problem": None,
            }
        )

    about = {"http-status": status.decode("utf-8", "replace")} | {f"http-header-{k}": v for k, v in headers.items()} | {"payload-digest": payload_digest, "payload-length": str(len(payload))}
    about |= {f"source-{k}": v for k, v in fields.items() if k.lower().endswith("-digest")}
    readable = re.match(r"text/|application/(xhtml|xml|json)", kind)
    if readable:
        try:
            text = content.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            text = content.decode("utf-8", "replace")
        text = plain_text(text) if "html" in kind else text
        about["conversion"] = name_of("conversion")
    add("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about.items()).encode(), {})
    if readable:
        add("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"), {"WARC-Concurrent-To": name_of("metadata")})
    return rows


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records (``DERIVED``) of every response in the column ``record``.

    ``record`` in the result is the whole WARC record, ready to be written one
    after the other.  A null, broken or other record gives one row with only
    ``problem``; a response that holds no text gives metadata alone.
    """

    def run(batches):
        import pyarrow as pa

        types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
        schema = pa.schema([(name, types[kind]) for name, kind in (f.split() for f in DERIVED.split(", "))])
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = [row for record in batch.column(0).slice(at, 100).to_pylist() for row in derive(record)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return responses.select("record").mapInArrow(run, DERIVED)
