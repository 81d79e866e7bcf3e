"""Build accounts and authorize each command's caller against them.

``organizer`` and ``user`` commands share one login namespace, and a ``user`` command is valid
only if its caller's organizer claim succeeded. Whether a claim succeeds can therefore depend on
an earlier claim, to any depth. These dependencies arise only from login conflicts (*contests*):
one organizer candidate assigned a login to a participant before another candidate claimed it.
Once the conflicts are resolved, building the accounts takes one join and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lectern.commands.protocol import requires_role
from lectern.functions.conditions import isin_sql
from lectern.operators.joins import join_nullable_key, join_aggregate, union_all
from lectern.operators.ordered import first_row_per_key
from lectern.schema import ROLES
from lectern.sources.scratch import materialize

# Login conflicts are rare. At most this many per pass are resolved on the driver, in log order.
SEQUENTIAL_CONTESTS = 10_000


def build_accounts(commands: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return ``login, pssw, role, created_seq, created_by`` for ``stored`` and new accounts."""
    claims = commands.filter(
        "command = 'organizer' AND usable AND knows_secret"
    ).selectExpr(
        "other_login AS login",
        "newpassword AS pssw",
        "'org' AS role",
        "seq AS created_seq",
    )
    if stored is not None:
        claims = claims.unionByName(stored)
    claims = materialize(first_row_per_key(claims, "login", "created_seq"))
    organizer_claims = claims.filter("role = 'org'").selectExpr(
        "login", "pssw AS password", "created_seq AS sponsor"
    )
    enrolments = (
        commands.filter("command = 'user' AND usable")
        .join(organizer_claims, ["login", "password"])
        .filter("sponsor < seq")
        .selectExpr(
            "other_login AS login",
            "newpassword AS pssw",
            "'usr' AS role",
            "seq AS created_seq",
            "login AS created_by",
            "sponsor",
        )
    )
    conflicts = (
        enrolments.join(claims.selectExpr("login", "created_seq AS rival"), "login")
        .filter("created_seq < rival")
        .select("sponsor", "rival")
    )
    valid_enrolments = _drop_invalid_enrolments(enrolments, conflicts).drop("sponsor")
    return first_row_per_key(
        union_all([claims, valid_enrolments]), "login", "created_seq"
    )


def _drop_invalid_enrolments(enrolments: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Drop enrolments made by organizer candidates whose own login claim failed.

    Claims are identified by seq. A ``rival`` claim loses if a conflicting ``sponsor`` claim is
    valid, and a sponsor always precedes its rival. Each pass resolves the earliest conflicts,
    regardless of dependency depth, plus every conflict whose sponsor is uncontested.
    """
    losing_batches = []
    while True:
        earliest_conflicts = (
            conflicts.orderBy("rival").limit(SEQUENTIAL_CONTESTS).collect()
        )
        losing_seqs = _find_losing_claims(earliest_conflicts)
        if len(earliest_conflicts) < SEQUENTIAL_CONTESTS:
            break
        contested_claims = conflicts.selectExpr("rival AS sponsor").distinct()
        resolved = join_aggregate(conflicts, contested_claims, "sponsor", "left_anti")
        resolved = resolved.unionByName(
            conflicts.filter(isin_sql("rival", losing_seqs))
        )
        losing_claims = materialize(resolved.select("rival").distinct())
        losing_batches.append(losing_claims.toDF("sponsor"))
        unresolved = conflicts.join(losing_claims, "rival", "left_anti")
        conflicts = materialize(
            unresolved.join(losing_batches[-1], "sponsor", "left_anti").distinct()
        )
    if losing_batches:
        enrolments = enrolments.join(union_all(losing_batches), "sponsor", "left_anti")
    return enrolments.filter(f"NOT {isin_sql('sponsor', losing_seqs)}")


def _find_losing_claims(sorted_conflicts: list[Row]) -> set[int]:
    losing_seqs = set()
    for conflict in sorted_conflicts:
        if conflict.sponsor not in losing_seqs:
            losing_seqs.add(conflict.rival)
    return losing_seqs


def authorize(commands: DataFrame, accounts: DataFrame) -> DataFrame:
    """Replace the credential columns with ``caller``, ``caller_role`` and ``authorized``.

    The caller's account must have been created earlier in the log, match the given password and
    have a role the command explicitly allows: an organizer cannot act as a participant.
    """
    needs_account = requires_role(*ROLES)
    has_allowed_role = " OR ".join(
        f"caller_role = '{role}' AND {requires_role(role)}" for role in ROLES
    )
    authorized = f"""CASE WHEN command = 'organizer' THEN knows_secret
                          WHEN {needs_account} THEN coalesce({has_allowed_role}, false)
                          ELSE true END"""
    account_lookup = accounts.selectExpr(
        "login AS caller", "pssw", "role", "created_seq"
    )
    with_caller = commands.withColumn(
        "caller", F.expr(f"if({needs_account}, login, NULL)")
    )
    return (
        join_nullable_key(with_caller, account_lookup, "caller", spread="seq")
        .withColumn(
            "caller_role",
            F.expr("if(password = pssw AND created_seq < seq, role, NULL)"),
        )
        .withColumn("authorized", F.expr(authorized))
        .drop("password", "newpassword", "knows_secret", "pssw", "role", "created_seq")
    )
