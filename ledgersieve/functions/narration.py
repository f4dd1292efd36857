"""Parse an entry's narration into its kind, reversal reference, category and parties."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from ledgersieve.functions.literals import case_when, literal
from ledgersieve.functions.text import contains_any, matches_label

# Lowercase markers for fee, tax and housekeeping entries.
NOISE_PHRASES = (
    "fee\\",
    "vat\\",
    "small balance",
    "amf +",
    "bank ch",
    "branchsweep",
    "charges on client withdrawal",
)
NOISE_TYPES = ("branch changed",)
NOISE_CHANNELS = ("stamp duties", "pos transaction receivable")

# Lowercase reversal markers. Every system or free-text marker contains one of REVERSAL_WORDS.
REVERSAL_WORDS = ("rvsl", "revers")
SYSTEM_REVERSAL_MARKERS = ("rvsl_", "rvslbp_")
FREE_TEXT_REVERSAL_MARKERS = ("rvsl\\", "rvsl-", "rvsl -", "revers")

# Free-text payment reference formats in priority order: (triggers, start marker, stop marker).
TOKEN_FORMATS = (
    (("RVSL\\",), "REP-", "\\|"),
    (("RVSL -", "RVSL-"), "ETRN_", "_"),
    (("Reversal: ",), "Reversal: ", "\n"),
    (("Reversal ",), "Reversal ", "\t"),
)

# Product code to category mappings, in priority order.
CREDIT_KEYWORDS = {"LOANDIS": "Nano", "PSCRDBP": "POS"}
DEBIT_KEYWORDS = {
    "Repayment": "Loan Repayment",
    "ATPRCH": "Airtime",
    "DTPRCH": "Data",
    "CTVPRCH": "Cable TV",
    "ETPRCH": "Electricity",
}

# A structured narration has 14 pipe-delimited fields; PARTY_FIELDS indexes the ones we extract.
FIELD_COUNT = 14
PARTY_FIELDS = {
    "receiver_account": 0,
    "receiver_name": 1,
    "receiver_bank": 2,
    "sender_account": 3,
    "sender_name": 4,
    "sender_bank": 5,
    "note_datetime": 10,
}

PLAIN_NOTES = "replace(notes, " + literal("\\") + ")"

_IS_ADJUSTMENT = contains_any("lower(txn_type)", ["adjustment"])


def is_reversal_candidate(lower_notes: str) -> str:
    """Build a cheap prefilter that matches every reversal entry, with few false positives."""
    return f"({_IS_ADJUSTMENT} OR {contains_any(lower_notes, REVERSAL_WORDS)})"


def kind(lower_notes: str) -> str:
    """Classify as ``noise``, ``adjustment``, ``system``, ``free_text``, ``mention`` or ``kept``."""
    reversal_kind = case_when(
        [
            (contains_any(lower_notes, SYSTEM_REVERSAL_MARKERS), "'system'"),
            (contains_any(lower_notes, FREE_TEXT_REVERSAL_MARKERS), "'free_text'"),
        ],
        otherwise="'mention'",
    )
    return case_when(
        [
            (matches_label("txn_type", NOISE_TYPES), "'noise'"),
            (matches_label("channel", NOISE_CHANNELS), "'noise'"),
            (contains_any(lower_notes, NOISE_PHRASES), "'noise'"),
            (_IS_ADJUSTMENT, "'adjustment'"),
            (contains_any(lower_notes, REVERSAL_WORDS), reversal_kind),
        ],
        otherwise="'kept'",
    )


def reversed_txn_id() -> str:
    """Extract the transaction id from a system reversal; null if it is missing or overflows."""
    digits = case_when(
        (
            contains_any("notes", [marker]),
            f"regexp_extract(notes, '{marker}[A-Z]+_([0-9]+)')",
        )
        for marker in map(str.upper, SYSTEM_REVERSAL_MARKERS)
    )
    return f"try_cast({digits} AS bigint)"


def extract_reversal_token(fixed_tokens: Mapping[str, str]) -> str:
    """Extract a free-text reversal's reference to its original entry; null if there is none."""
    parsed = [
        (
            contains_any("notes", triggers),
            f"substring_index(split_part(notes, {literal(start)}, 2), {literal(stop)}, 1)",
        )
        for triggers, start, stop in TOKEN_FORMATS
    ]
    fixed = [
        (contains_any("notes", [key]), literal(token))
        for key, token in fixed_tokens.items()
    ]
    return f"nullif({case_when(parsed + fixed)}, '')"


def keyword_category(signed_amount: str, repayment_exclusions: Iterable[str]) -> str:
    """Categorize an entry by product code and amount sign; null for a zero or null amount."""
    exclusions = {"Loan Repayment": contains_any("notes", repayment_exclusions)}

    def match_keywords(keywords: Mapping[str, str], otherwise: str) -> str:
        cases = (
            (
                f"{contains_any('notes', [keyword])} AND NOT {exclusions.get(category, 'false')}",
                literal(category),
            )
            for keyword, category in keywords.items()
        )
        return case_when(cases, literal(otherwise))

    return case_when(
        [
            (f"{signed_amount} > 0", match_keywords(CREDIT_KEYWORDS, "Inflow")),
            (f"{signed_amount} < 0", match_keywords(DEBIT_KEYWORDS, "Outflow")),
        ]
    )


def split_fields(plain_notes: str) -> str:
    return f"split({plain_notes}, r'\\|', {FIELD_COUNT})"


def extract_party_columns(fields: str) -> dict[str, str]:
    """Extract the party columns from a split narration; all null if it is not structured."""
    return {
        name: f"if(size({fields}) = {FIELD_COUNT}, get({fields}, {position}), NULL)"
        for name, position in PARTY_FIELDS.items()
    }
