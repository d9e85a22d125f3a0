"""Secrets in texts, told apart by who owns them.

Patterns find what looks like a credential. The same value in the repositories of many owners
is an example that people copy; a value that one owner alone uses may be live. Each value is
therefore counted over the whole corpus by distinct owners and repositories. Values travel as
hashes, and only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.patterns import find_all
from shoplens.llm.work import written
from shoplens.operators.joins import find_hot_keys, join_hot_keys_apart

#: A name, a separator and a value of 8 characters or more (checked after matching, since a
#: short value uses up its name).
ASSIGNMENT = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
#: Kinds in the order in which spans at the same place are listed. Runs of these characters
#: are matched whole, so the least length can stand in the pattern.
KINDS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
MIN_VALUE = 8
#: Credentials that show by their own form, one pattern for each kind. All are searched at once.
FORMS = {
    "private_key": r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:[^-]*+-(?!-)){0,16}[^-]*+"
                   r"-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----",
    "url": r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]{1,30}://[^\s:/@\"'<>]*+:[^\s/@\"'<>]++(?=@)",
    "signed": r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{5,}+\.[A-Za-z0-9_-]{5,}+\.[A-Za-z0-9_-]{5,}+",
    "service": r"(?<![A-Za-z0-9])(?:gh[opsur]_[A-Za-z0-9]{20,}|github_pat_[A-Za-z0-9_]{20,}|"
               r"glpat-[A-Za-z0-9_-]{20,}|xox[a-z]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,}|"
               r"sk-[A-Za-z0-9_-]{32,}|AIza[A-Za-z0-9_-]{35}|npm_[A-Za-z0-9]{36}|hf_[A-Za-z0-9]{30,})",
}
#: Words in values that nobody uses as they are.
PLACEHOLDER = r"(?i)example|changeme|placeholder|dummy|your[_-]|xxxx|^(.)\1+$"


def secret_spans(text: Column) -> Column:
    """All candidates: array of (start, rank of the kind, end, kind, secret), in order."""
    def of_kind(rank: int, kind: str, pattern: str) -> Column:
        def span(match: Column) -> Column:
            value = match["value"]
            if kind == "assign":
                value = F.regexp_extract(value, ASSIGNMENT, 2)
            return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"),
                            match["end"].alias("end"), F.lit(kind).alias("kind"),
                            value.alias("secret"))
        return F.transform(find_all(text, pattern), span)

    def formed(match: Column) -> Column:
        value = match["value"]
        kind = (F.when(value.startswith("-----"), "private_key").when(value.contains("://"), "url")
                .when(value.startswith("eyJ"), "signed").otherwise("service"))
        # A key's line breaks and a password's address may differ from copy to copy.
        secret = (F.when(kind == "private_key", F.regexp_replace(
            value, r"-----[A-Z0-9 ]+-----|\\[nr]|\s", ""))
            .when(kind == "url", F.regexp_extract(value, "://[^:]*:(.*)$", 1)).otherwise(value))
        return F.struct(match["start"].alias("start"), F.lit(len(KINDS)).alias("rank"),
                        match["end"].alias("end"), kind.alias("kind"), secret.alias("secret"))

    found = [F.filter(of_kind(rank, *kind), lambda s: F.length(s["secret"]) >= MIN_VALUE)
             for rank, kind in enumerate(KINDS.items())]
    return F.array_sort(F.concat(
        *found, F.transform(find_all(text, "|".join(FORMS.values())), formed)))


def looks_live(secret: Column) -> Column:
    """Letters and digits mixed, and no placeholder."""
    return secret.rlike("[0-9]") & secret.rlike("[A-Za-z]") & ~secret.rlike(PLACEHOLDER)


def scan_secrets(docs: DataFrame, owner: Column, repository: Column, id_col: str = "doc_id",
                 text_col: str = "text", shared_by: int = 3) -> DataFrame:
    """Find the secrets of each document and count who else has them.

    -> doc_id, spans (array of start, end, kind, secret_hash), n_shared, n_live

    ``n_shared`` counts spans whose value ``shared_by`` owners or more have; ``n_live`` counts
    the others that look live. Places count code points, ends exclusive.

    NULL and empty texts have no spans. A NULL owner or repository counts as one more of them.
    Repeated rows and NULL ids return one row each; other columns are ignored.
    """
    spans = F.transform(secret_spans(F.col("text")), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
        F.sha2(s["secret"], 256).alias("secret_hash"), looks_live(s["secret"]).alias("live")))
    found = written(
        docs.select(F.col(id_col).alias("doc_id"), owner.cast("string").alias("owner"),
                    repository.cast("string").alias("repository"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select("doc_id", "owner", "repository", spans.alias("spans"))
        .withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    each = found.select("row", "owner", "repository", F.explode("spans").alias("span")).select(
        "row", "owner", "repository", "span.secret_hash", "span.live")
    owners = (each.select("secret_hash", "owner", "repository").distinct()
              .groupBy("secret_hash", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("secret_hash").agg(F.count("*").alias("owners"),
                                          F.sum("repositories").alias("repositories")))
    shared = F.col("owners") >= shared_by
    # Values that are copied very widely get their counts by broadcast.
    counted = join_hot_keys_apart(each, owners, "secret_hash", find_hot_keys(each, "secret_hash"))
    verdicts = counted.groupBy("row").agg(
        F.count_if(shared).alias("n_shared"), F.count_if(~shared & F.col("live")).alias("n_live"),
        F.max("repositories").alias("most_repositories"))
    return found.join(verdicts, "row", "left").select(
        "doc_id", F.transform("spans", lambda s: s.dropFields("live")).alias("spans"),
        F.coalesce("n_shared", F.lit(0)).alias("n_shared"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("most_repositories", F.lit(0)).alias("most_repositories"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
