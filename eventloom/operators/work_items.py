"""Tickets, commits, deploys and comments followed across the systems that record them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.graph import connected_components
from ..session import reliable_checkpoint
from . import asof
from .dims import ticket_ids, ticket_links
from .views import payload_text


def link_work_items(parsed: DataFrame) -> DataFrame:
    """``kind, item, group_id, items``: the piece of work that each ticket, commit, deploy and comment belongs to.

    A commit links its SHA and the tickets it names, a deploy its id and SHA, a
    comment its id and the tickets it names; what is linked, also through
    others, is one group.  ``group_id`` is its smallest ``kind:item`` and
    ``items`` its size.  Events without any id give no item.
    """
    kind, event_id, sha = F.col("event_type"), F.col("event_id"), payload_text("commit_sha")
    item = lambda name, value, where: F.when(where & (value != ""), F.concat(F.lit(f"{name}:"), value))
    own = F.array(item("ticket", event_id, kind == "ticket_transition"), item("commit", sha, kind.isin("commit", "deploy")),
                  item("deploy", event_id, kind == "deploy"), item("comment", event_id, kind == "comment"))
    named = F.when(kind.isin("commit", "comment"), F.transform(ticket_ids(F.col("message"), payload_text("ticket_id")), lambda t: F.concat(F.lit("ticket:"), t)))
    nodes = F.array_compact(F.concat(own, F.coalesce(named, F.array().cast("array<string>"))))
    # each item with the first one of its event: as many rows as items, and an item alone is linked to itself
    links = reliable_checkpoint(
        parsed.filter(kind.isin("ticket_transition", "commit", "deploy", "comment")).select(nodes.alias("n")).filter(F.size("n") > 0)
        .select(F.col("n")[0].alias("a"), F.explode("n").alias("b")).distinct())
    grouped = (links.select(F.col("b").alias("node")).distinct().join(connected_components(links), "node", "left")
               .select("node", F.coalesce("root", "node").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("items"))
    name = F.substring_index("node", ":", 1)
    return grouped.join(sizes, "group_id").select(name.alias("kind"), F.expr("substring(node, instr(node, ':') + 1)").alias("item"), "group_id", "items")


def ticket_delivery_timeline(parsed: DataFrame) -> DataFrame:
    """When each ticket was opened, started, first committed to, first deployed and done, and how many commits name it.

    ``done`` counts from the opening on, and a deploy from the first commit with
    its SHA on.  Steps that never happened are NULL, and steps may be out of order.
    """
    status = F.lower(F.trim("status"))
    moves = (parsed.filter("event_type = 'ticket_transition' and event_id != ''")
             .groupBy(F.col("event_id").alias("ticket_id"), F.when(status.isin("open", "in progress", "done"), status).alias("st"), "ts_event").agg(F.lit(1)))
    first = lambda st: F.min(F.when(F.col("st") == st, F.col("ts_event")))
    tickets = moves.groupBy("ticket_id").agg(first("open").alias("opened"), first("in progress").alias("started"))
    done = (moves.filter("st = 'done'").join(tickets, "ticket_id").filter(F.col("ts_event") >= F.col("opened"))
            .groupBy("ticket_id").agg(F.min("ts_event").alias("done")))

    commits = (ticket_links(parsed, event_types=("commit",)).groupBy("ticket_id", payload_text("commit_sha").alias("sha"))
               .agg(F.min("ts_event").alias("committed")))
    deploys = parsed.filter("event_type = 'deploy'").select(payload_text("commit_sha").alias("sha"), "ts_event").filter("sha != ''").distinct()
    delivered = (asof.next_at_or_after(commits, deploys, ["sha"], "committed", "ts_event", "deployed").groupBy("ticket_id")
                 .agg(F.min("committed").alias("first_commit"), F.min("deployed").alias("first_deploy"), F.count_if(F.col("sha") != "").alias("commits")))
    return (tickets.join(done, "ticket_id", "left").join(delivered, "ticket_id", "left")
            .select("ticket_id", "opened", "started", "first_commit", "first_deploy", "done", F.coalesce("commits", F.lit(0)).cast("long").alias("commits")))
