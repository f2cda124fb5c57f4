"""Find secrets in texts and tell live-looking ones from widely copied examples.

A key printed in a manual turns up in many texts or those of many owners; a key
that someone leaked turns up in a few texts of one owner.  So candidates are
counted over the whole corpus by the distinct repositories and owners that hold
them.  Copies of a text count once, since they say nothing about the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.llm.common import stored

#: Kind, pattern, the group that holds the secret, and the least length of that group.  Spans cover the whole match.
BASE_KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Long strings of mixed letters and digits are secrets only if they belong to one owner.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])[A-Za-z0-9_-]{24,}", 0, 24)
#: The same with the + / = of base64, where URLs are blanked out.  The secret is what stands before the padding.
ENCODED = (
    "opaque",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z0-9_-]*+[+/=])"
    r"([A-Za-z0-9+/_-]{24,})(?:={1,2}(?![A-Za-z0-9+/_=-]))?",
    1,
    24,
)
#: Every character of a URL, from the second slash after its scheme up to its query.
URL_CHARACTER = r"(?<=:/)/|\G(?!\A)[^\s\"'<>?#=]"
#: Where letter case or digits set in.  Random strings have such a place every two or three characters, file paths hardly one a word.
BREAK, BREAK_EVERY = r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])", 6
KINDS = [*BASE_KINDS, OPAQUE, ENCODED]
FEW_OWNERS = 2
FEW_REPOSITORIES = 100


def matches(text: Column, number: int) -> Column:
    """An array with an entry a match of a kind: the text's length before it since the last one, its own, the secret."""
    _, pattern, group, _ = KINDS[number]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("before"), whole.alias("whole"), secret.alias("secret"))
    return F.transform(
        F.filter(zipped, lambda m: m["whole"].isNotNull()),
        lambda m: F.struct(F.lit(number).alias("kind"), F.length(m["before"]).alias("before"), F.length(m["whole"]).alias("length"), m["secret"].alias("secret")),
    )


def find_spans(docs: DataFrame, key: str, text: str, repository: str, owner: str) -> DataFrame:
    """A row for every candidate: its document, kind, start and end in characters, and hashes of the whole text and the secret."""
    body = F.col("body")
    rows = docs.select(
        F.col(key).alias("doc"), F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"), F.col(text).alias("body")
    )
    any_kind = reduce(Column.__or__, [body.rlike(pattern) for _, pattern, _, _ in KINDS])
    without_urls = F.when(body.contains("://") & body.rlike(ENCODED[1]), F.regexp_replace(body, URL_CHARACTER, " ")).otherwise(body)
    searched = rows.where(any_kind).withColumns({"copy": F.xxhash64("body"), "without_urls": without_urls})
    texts = [F.col("without_urls") if kind is ENCODED else body for kind in KINDS]
    found = searched.withColumn("found", F.concat(*[F.when(text.rlike(kind[1]), matches(text, i)).otherwise(F.array()) for i, (kind, text) in enumerate(zip(KINDS, texts))]))
    each = found.select("doc", "repository", "owner", "copy", F.posexplode("found").alias("n", "m")).select("doc", "repository", "owner", "copy", "n", "m.*")
    so_far = Window.partitionBy("doc", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("before") + F.col("length")).over(so_far)
    least = F.element_at(F.array(*[F.lit(k[3]) for k in KINDS]), F.col("kind") + 1)
    encoded = F.col("kind") == KINDS.index(ENCODED)
    path = F.col("secret").rlike("[+/]") & (F.regexp_count("secret", F.lit(BREAK)) * BREAK_EVERY < F.length("secret"))
    spans = each.withColumn("end", end).where((F.length("secret") >= least) & ~(encoded & path)).withColumn("start", F.col("end") - F.col("length"))
    # a piece of an encoded string is no secret of its own
    before = Window.partitionBy("doc").orderBy("start", F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    inside = (F.col("kind") == KINDS.index(OPAQUE)) & (F.col("end") <= F.coalesce("encoded_end", F.lit(0)))
    whole = spans.withColumn("encoded_end", F.max(F.when(encoded, F.col("end"))).over(before)).where(~inside)
    return whole.select("doc", "repository", "owner", "copy", F.least("kind", F.lit(len(BASE_KINDS))).alias("kind"), "start", "end", F.xxhash64("secret").alias("secret"))


def ownership(spans: DataFrame) -> DataFrame:
    """In how many distinct repositories and owners each secret occurs, where equal texts count for the first of theirs.

    Repeats within a repository collapse before anything is counted, so an
    example that fills the corpus reaches its final group as a few rows.
    """
    texts = spans.groupBy("secret", "copy").agg(F.min(F.struct("owner", "repository")).alias("first")).select("secret", "first.*")
    held = texts.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = held.groupBy("secret", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("secret").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source", few_owners: int = FEW_OWNERS,
                 few_repositories: int = FEW_REPOSITORIES) -> DataFrame:
    """``key``, kind, start, end, repositories, owners and live of every secret.

    ``live`` marks secrets of fewer than ``few_owners`` owners and
    ``few_repositories`` repositories, with copies of a text counted once;
    strings of kind ``opaque`` are given only where they are live.  Offsets count characters
    and ends are exclusive.  Null and empty texts have no secrets; a null
    repository or owner counts as one of its own.  ``key`` must be unique.
    """
    spans = stored(find_spans(docs, key, text, repository, owner), "secret-spans")
    judged = spans.join(ownership(spans), "secret").withColumn("live", (F.col("owners") < few_owners) & (F.col("repositories") < few_repositories))
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    kept = judged.where(F.col("live") | (F.col("kind") < len(BASE_KINDS)))
    return kept.select(
        F.col("doc").alias(key), F.element_at(names, F.col("kind") + 1).alias("kind"), F.col("kind").alias("kind_order"), "start", "end", "repositories", "owners", "live"
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of an array of structs (start, kind_order, kind, end, ...), sorted and joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
