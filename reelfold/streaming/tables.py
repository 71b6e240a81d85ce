"""Streams that keep a replica of a catalog table, or the user table, up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reelfold.operators import edits as edit_log
from reelfold.operators.accounts import build_new_accounts, deduplicate_accounts
from reelfold.plans.joins import skew_join
from reelfold.plans.scratch import materialize
from reelfold.schemas import LONG, STRING, STRING_ARRAY, struct
from reelfold.sources.stored import StoredTable
from reelfold.streaming.runner import start

# The validation result of each edit, which is rejected if it has any `reasons`. `judged_at` is
# the version of the target table it was validated against.
EDIT_RESULT_SCHEMA = struct(
    seq=LONG, op=STRING, id=STRING, reasons=STRING_ARRAY, judged_at=LONG
)


class OutOfOrderError(RuntimeError):
    """Raised when a batch contains a record that should precede one that was already applied."""


def start_edit_stream(
    edits: DataFrame,
    table_name: str,
    target: StoredTable,
    edit_results: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each edit of the film, genre or person table to `target` exactly once.

    A row's edits must arrive in `seq` order across batches, though duplicates may arrive at any
    time. Otherwise the stream fails with `OutOfOrderError` before writing anything.

    Each edit is validated once, and its result is saved before the target is written. Writing the
    target advances its version, so results recorded at the current version are still pending.
    """

    def process_batch(batch: DataFrame) -> None:
        target_df, version = target.read(), target.version
        batch_edits = materialize(edit_log.table_edits(batch, table_name))
        new_edits = skew_join(
            batch_edits, edit_results.read().select("seq"), "seq", "left_anti"
        )
        prior_results = edit_results.read().join(
            batch_edits.select("id").distinct(), "id", "left_semi"
        )
        _validate_seq_order(new_edits, prior_results, "id", "seq")
        validated = edit_log.check_targets(new_edits, target_df)
        edit_results.merge(
            validated.selectExpr(
                "seq", "op", "id", "reasons", f"{version}L AS judged_at"
            )
        )
        pending = edit_log.accepted(edit_results.read()).filter(
            f"judged_at = {version}"
        )
        change = edit_log.net_change(
            target_df, skew_join(batch_edits, pending, "seq", "left_semi"), table_name
        )
        target.merge(change.rows, deletes=change.touched)

    entity_edits = edits.filter(col("entity") == table_name)
    return start(
        entity_edits, process_batch, [target, edit_results], checkpoint, interval
    )


def start_provisioning_stream(
    profiles: DataFrame,
    accounts: StoredTable,
    email_claims: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert an account for each new email as profiles arrive in `seq` order, never updating any.

    The first valid profile for an email claims it permanently, even if that profile creates no
    user because its id has since been taken. `email_claims`, keyed by email, records those
    profiles, so the result matches a single batch run over all profiles. If a profile arrives too
    late to guarantee this, the stream fails with `OutOfOrderError`.
    """

    def process_batch(batch: DataFrame) -> None:
        existing_accounts = accounts.read()
        candidates = materialize(
            build_new_accounts(batch, existing_accounts.filter("created_seq IS NULL"))
        )
        _validate_seq_order(candidates, email_claims.read(), "email", "created_seq")
        email_claims.insert_absent(candidates)
        claim_holders = skew_join(
            candidates, email_claims.read(), "created_seq", "left_semi"
        )
        _validate_seq_order(claim_holders, existing_accounts, "id", "created_seq")
        accounts.insert_absent(deduplicate_accounts(claim_holders, "id"))

    return start(
        profiles, process_batch, [accounts, email_claims], checkpoint, interval
    )


def _validate_seq_order(
    incoming: DataFrame, applied: DataFrame, key_col: str, seq_col: str
) -> None:
    min_seqs = incoming.groupBy(key_col).agg(F.min(seq_col).alias("arriving"))
    violations = (
        applied.select(key_col, seq_col)
        .join(min_seqs, key_col)
        .filter(col("arriving") < col(seq_col))
    )
    if violation := violations.first():
        raise OutOfOrderError(
            f"seq {violation.arriving} arrived after seq {violation[seq_col]}, which has the same {key_col}."
            " Replay the feed into a new folder, in seq order or in one batch."
        )
