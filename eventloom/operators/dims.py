"""Canonical join keys derived from the payload: service, env, account, region.

Sources name a service in different ways: a ``service`` field, a label, the
repository, or only a host name such as ``pay-api-3.prod.corp``.  The first
non-empty of those candidates is mapped through the alias table (matching the
alias kind of the candidate) and lower-cased when no alias matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast
from ..schema import RECORD_KEY
from .views import TICKET_ID_PATTERN, payload

ENV_NAMES = ("prod", "stage", "dev")
ANY_KIND = "*"


def _nz(col: Column) -> Column:
    """NULL for empty text, so ``coalesce`` picks the first non-empty value."""
    return F.when(col != "", col)


def host_service(host: Column) -> Column:
    """Host name's first dot-separated part without a trailing ``-<digits>``."""
    first = F.substring_index(F.coalesce(host, F.lit("")), ".", 1)
    return F.regexp_replace(first, r"-[0-9]+$", "")


def host_env(host: Column) -> Column:
    parts = F.split(F.coalesce(host, F.lit("")), r"\.")
    second = F.try_element_at(parts, F.lit(2))
    return F.when(second.isin(*ENV_NAMES), second)


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """``(alias, kind, service)`` plus an any-kind entry per alias.

    Exact copies collapse; should one alias name two services, the smallest
    name wins so every event keeps exactly one row.
    """
    exact = aliases.groupBy("alias", "kind").agg(F.min("service").alias("service"))
    any_kind = aliases.groupBy("alias").agg(F.min("service").alias("service")) \
                      .withColumn("kind", F.lit(ANY_KIND))
    return exact.unionByName(any_kind).select(
        F.col("alias").alias("__alias"), F.col("kind").alias("__kind"),
        F.col("service").alias("__service"))


def with_canonical_dims(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """``parsed`` plus ``service``, ``env``, ``account_id``, ``region``, ``host``, ``pod``.

    The payload is a column of its own, so that it is parsed once and not for
    every field that is read.
    """
    p = F.col("__p")
    svc = _nz(p["service"])
    app = _nz(p["labels"]["app"])
    repo = _nz(p["repo"])
    hst = _nz(host_service(p["host"]))
    candidate = F.coalesce(svc, app, repo, hst)
    kind = (F.when(svc.isNotNull(), F.lit(ANY_KIND)).when(app.isNotNull(), F.lit("label"))
            .when(repo.isNotNull(), F.lit("repo")).when(hst.isNotNull(), F.lit("host")))
    env = F.coalesce(_nz(p["env"]), _nz(p["labels"]["env"]), host_env(p["host"]), F.lit(""))
    staged = parsed.withColumn("__p", payload()).select(
        *parsed.columns,
        candidate.alias("__cand"), kind.alias("__ck"), env.alias("env"),
        F.coalesce(p["account_id"], F.lit("")).alias("account_id"),
        F.coalesce(p["region"], F.lit("")).alias("region"),
        F.coalesce(p["host"], F.lit("")).alias("host"),
        F.coalesce(p["pod"], F.lit("")).alias("pod"),
    )
    joined = staged.join(
        bounded_broadcast(alias_lookup(aliases)),
        (F.col("__cand") == F.col("__alias")) & (F.col("__ck") == F.col("__kind")),
        "left",
    )
    service = F.coalesce(F.col("__service"), F.lower(F.col("__cand")), F.lit(""))
    return joined.withColumn("service", service).drop("__cand", "__ck", "__alias", "__kind", "__service")


def canonical_dims(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical service, env, account and region per event record."""
    return with_canonical_dims(parsed, aliases).select(*RECORD_KEY, "service", "env", "account_id", "region")


def ticket_ids(message: Column, ticket_id: Column, pattern: str = TICKET_ID_PATTERN) -> Column:
    """The distinct ticket ids in a message and in the payload's own ticket field."""
    return F.array_distinct(F.concat(
        F.regexp_extract_all(message, F.lit(pattern), 0),
        F.regexp_extract_all(F.coalesce(ticket_id, F.lit("")), F.lit(pattern), 0),
    ))


def ticket_links(parsed: DataFrame, pattern: str = TICKET_ID_PATTERN,
                 event_types: tuple[str, ...] = ("commit", "comment")) -> DataFrame:
    """One row per event and distinct ticket id found in its message or ticket_id."""
    found = ticket_ids(F.col("message"), payload()["ticket_id"], pattern)
    return (parsed.filter(F.col("event_type").isin(*event_types))
            .select("*", F.explode(found).alias("ticket_id")))


def extract_ticket_ids(parsed: DataFrame, pattern: str = TICKET_ID_PATTERN) -> DataFrame:
    return ticket_links(parsed, pattern).select(*RECORD_KEY, "event_type", "event_id", "ticket_id")
