"""Text and page jobs: links, article bodies, metadata, document summaries and chunks.

Each document or page is one row, and every job here works inside that row
with JVM-side string and array functions (regexp_extract_all, split,
aggregate), so the work is spread across tasks by rows and never shuffled.
Whole texts are processed; nothing is cut to a prefix before the rules run.
Article body extraction needs an HTML tokenizer, so it runs Python's
standard-library parser in an Arrow-batched ``mapInPandas``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.markup import PageParser, decode_references
from vitrine.functions.text import collapse_ws
from vitrine.sources.tables import read_table

WORDS_PER_MINUTE = 200
MAX_TAGS = 5
EXCERPT_CHARS = 200
CHUNK_CHARS = 3000


# ---------------------------------------------------------------- links

HREF = r'(?i)(?<![\w-])href="([^"]*)"'


def extract_links(pages: DataFrame, contains: str = "/") -> DataFrame:
    """Distinct links of each page (query string removed) that contain ``contains``, with counts."""
    hrefs = pages.select("page_id", F.explode(F.regexp_extract_all("html", F.lit(HREF), 1)).alias("href"))
    links = hrefs.select("page_id", F.substring_index("href", "?", 1).alias("link"))
    kept = links.filter((F.col("link") != "") & F.col("link").contains(contains))
    return kept.groupBy("page_id", "link").agg(F.count(F.lit(1)).cast("int").alias("n"))


def page_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_links(read_table(spark, base_dir, "pages"))


# ---------------------------------------------------------------- summaries

# The first line that is not blank, trimmed: from the first character that is
# not white space to the last such character of its line.
FIRST_LINE = r"(?U)\S(?:[^\n]*\S)?"


def summarize(docs: DataFrame) -> DataFrame:
    """Word count, reading time, hashtags and first-paragraph excerpt per document."""
    text = F.col("text")
    words = F.coalesce(F.regexp_count(text, F.lit(r"(?U)\S+")), F.lit(0)).cast("int")
    tags = F.regexp_extract_all(text, F.lit(r"#([\p{L}\p{N}_]+)"), 1)
    tags = F.filter(F.transform(F.coalesce(tags, F.array()), lambda t: F.lower(t)), lambda t: F.length(t) > 2)
    tags = F.slice(F.array_sort(F.array_distinct(tags)), 1, MAX_TAGS)
    excerpt = F.substring(F.regexp_extract(text, FIRST_LINE, 0), 1, EXCERPT_CHARS)
    return docs.select(
        "doc_id", words.alias("words"),
        F.greatest(F.lit(1), F.ceil(words / WORDS_PER_MINUTE)).cast("int").alias("read_minutes"),
        tags.alias("tags"), excerpt.alias("excerpt"))


def document_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarize(read_table(spark, base_dir, "documents"))


def paragraphs(text: Column) -> Column:
    """Blank-line separated paragraphs, trimmed, empty ones dropped."""
    parts = F.transform(F.split(text, r"\n\s*\n"), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda p: p != "")


def chunk(docs: DataFrame, max_chars: int = CHUNK_CHARS) -> DataFrame:
    """Greedy packing of whole paragraphs into chunks of at most ``max_chars`` characters.

    The fold runs inside each row with ``aggregate``: the state is the list of
    chunks so far, and a paragraph either extends the last chunk (separator
    costs 2) or opens a new one.  An oversized paragraph stays whole.
    """
    paras = paragraphs(F.col("text"))
    empty = F.array().cast("array<struct<n:int,text:string>>")

    def step(acc: Column, p: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        fits = (F.size(acc) > 0) & (F.length(last["text"]) + 2 + F.length(p) <= max_chars)
        grown = F.struct((last["n"] + 1).alias("n"), F.concat(last["text"], F.lit("\n\n"), p).alias("text"))
        opened = F.struct(F.lit(1).alias("n"), p.alias("text"))
        return F.when(fits, F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(grown))).otherwise(
            F.concat(acc, F.array(opened)))

    chunks = F.aggregate(F.coalesce(paras, F.array().cast("array<string>")), empty, step)
    exploded = docs.select("doc_id", F.posexplode(chunks).alias("chunk_no", "c"))
    return exploded.select("doc_id", F.col("chunk_no").cast("int"), F.col("c.n").cast("int").alias("n_paragraphs"),
                           F.length("c.text").cast("int").alias("n_chars"), F.col("c.text").alias("chunk"))


def document_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    return chunk(read_table(spark, base_dir, "documents"))


# ---------------------------------------------------------------- article body

# Containers tried in order for the article body.
BODY_CONTAINERS = ["article", "main"]

# Elements whose content is never body text.
SKIP_TAGS = {"script", "style", "nav", "header", "footer", "aside", "form", "noscript", "template", "svg"}

# Block elements and the Markdown prefix each gets.
BLOCK_PREFIX = {"h1": "# ", "h2": "## ", "h3": "### ", "h4": "#### ", "h5": "##### ", "h6": "###### ",
                "blockquote": "> ", "li": "- ", "p": "", "pre": ""}

# Whole class names, ids or roles that mark a block as boilerplate.
BOILERPLATE = re.compile(r"ads?|advert[\w-]*|banner|cookie[\w-]*|share|social|related|newsletter|promo[\w-]*|"
                         r"comments?|byline|author|sidebar", re.I)

# Elements that hold the page or its article are never boilerplate, whatever their class says.
HOLDERS = {"html", "body", "main", "article"}

# A byline paragraph: 'By Name' / 'Por Nome' / 'Par Nom' / 'Von Name'.
BYLINE = re.compile(r"^(by|por|par|von)\s+\S+(\s+\S+){0,4}$", re.I)

MIN_BLOCK_CHARS = 5
FALLBACK_MIN_CHARS = 50


class _BlockParser(PageParser):
    """Collects text blocks with their tag and whether they sit inside a body container."""

    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[str, str, bool]] = []
        self._stack: list[tuple[str, bool]] = []
        self._skip = 0
        self._container_depth = 0
        self._block: str | None = None
        self._buf: list[str] = []

    def _flush(self):
        if self._block is not None:
            text = " ".join("".join(self._buf).split())
            if text:
                self.blocks.append((self._block, text, self._container_depth > 0))
        self._block, self._buf = None, []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        marker = " ".join(v or "" for k, v in a.items() if k in ("class", "id", "role"))
        boiler = tag in SKIP_TAGS or (tag not in HOLDERS and any(map(BOILERPLATE.fullmatch, marker.split())))
        if tag in ("br", "img", "hr", "meta", "link", "input"):
            return
        self._stack.append((tag, boiler))
        if boiler:
            self._skip += 1
        if tag in BODY_CONTAINERS:
            self._container_depth += 1
        if tag in BLOCK_PREFIX:
            self._flush()
            self._block = tag

    def handle_endtag(self, tag):
        if tag in BLOCK_PREFIX:
            self._flush()
        if not any(t == tag for t, _ in self._stack):
            return
        while self._stack:
            t, boiler = self._stack.pop()
            if boiler:
                self._skip -= 1
            if t in BODY_CONTAINERS:
                self._container_depth -= 1
            if t == tag:
                break

    def handle_data(self, data):
        if self._skip == 0 and self._block is not None:
            self._buf.append(data)

    def close(self):
        super().close()
        self._flush()


def article_markdown(page_html: str | None) -> tuple[str | None, int, bool]:
    """Body of one page as light Markdown: (text, blocks kept, found in a container)."""
    if page_html is None:
        return None, 0, False
    parser = _BlockParser()
    parser.feed(page_html)
    parser.close()
    in_container = [b for b in parser.blocks if b[2]]
    if in_container:
        kept = [(t, x) for t, x, _ in in_container
                if len(x) >= MIN_BLOCK_CHARS and not (t == "p" and BYLINE.match(x))]
        found = True
    else:
        kept = [(t, x) for t, x, _ in parser.blocks if t == "p" and len(x) > FALLBACK_MIN_CHARS]
        found = False
    text = "\n\n".join(BLOCK_PREFIX[t] + x for t, x in kept)
    return text, len(kept), found


BODY_SCHEMA = "page_id bigint, url string, body string, n_blocks int, n_chars int, from_container boolean"


def _bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = [article_markdown(h) for h in pdf["html"]]
        yield pd.DataFrame({
            "page_id": pdf["page_id"], "url": pdf["url"],
            "body": [o[0] for o in out], "n_blocks": [o[1] for o in out],
            "n_chars": [len(o[0]) if o[0] is not None else None for o in out],
            "from_container": [o[2] for o in out]})


def extract_article_body(pages: DataFrame) -> DataFrame:
    """Article body per page as Markdown, boilerplate, short blocks and bylines dropped."""
    return pages.select("page_id", "url", "html").mapInPandas(_bodies, BODY_SCHEMA)


def article_body_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_article_body(read_table(spark, base_dir, "pages"))


# ---------------------------------------------------------------- metadata

JSON_LD = r'(?is)<script[^>]*type="application/ld\+json"[^>]*>(.*?)</script>'


def _tag_text(html_col: Column, tag: str) -> Column:
    raw = F.regexp_extract(html_col, rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}>", 1)
    cleaned = collapse_ws(decode_references(F.regexp_replace(raw, r"<[^>]*>", " ")))
    return F.nullif(cleaned, F.lit(""))


def structured_metadata(pages: DataFrame, type_name: str = "Article") -> DataFrame:
    """Title, author, date, image and counts from the first JSON-LD object of ``type_name``.

    Missing structured data falls back to the page's ``h1``, then ``title``;
    pages with no title at all are dropped.
    """
    blocks = F.regexp_extract_all("html", F.lit(JSON_LD), 1)
    parsed = F.transform(blocks, lambda b: F.try_parse_json(F.trim(b)))
    of_type = F.filter(parsed, lambda v: F.try_variant_get(v, "$['@type']", "string") == type_name)
    obj = F.get(of_type, 0)

    def field(path: str, typ: str = "string") -> Column:
        return F.try_variant_get(obj, path, typ)

    title = F.coalesce(field("$.headline"), field("$.name"), _tag_text(F.col("html"), "h1"),
                       _tag_text(F.col("html"), "title"))
    out = pages.select(
        "page_id", "url",
        title.alias("title"),
        F.coalesce(field("$.author.name"), field("$.author[0].name"), field("$.author")).alias("author"),
        F.coalesce(F.try_to_timestamp(field("$.datePublished")), F.try_to_timestamp(field("$.dateCreated")))
         .alias("published"),
        F.coalesce(field("$.image.url"), field("$.image[0]"), field("$.image")).alias("image"),
        field("$.interactionStatistic.userInteractionCount", "bigint").alias("likes"),
        field("$.commentCount", "bigint").alias("comments"),
        F.regexp_extract("html", r'(?i)<html[^>]*\blang="([^"]+)"', 1).alias("lang"),
        obj.isNotNull().alias("structured"))
    return out.filter(F.col("title").isNotNull()).withColumn("lang", F.nullif("lang", F.lit("")))


def article_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return structured_metadata(read_table(spark, base_dir, "pages"))



# Reference SQL (DuckDB) for page links.  RE2 has no look-behind, so the
# character before ``href`` is matched instead.
PAGE_LINKS_SQL = """
WITH h AS (
  SELECT page_id, unnest(regexp_extract_all(html, '(?i)(?:^|[^\\w-])href="([^"]*)"', 1)) AS href FROM pages),
l AS (SELECT page_id, split_part(href, '?', 1) AS link FROM h)
SELECT page_id, link, CAST(COUNT(*) AS INTEGER) AS n
FROM l WHERE link <> '' AND contains(link, '/')
GROUP BY page_id, link
"""
