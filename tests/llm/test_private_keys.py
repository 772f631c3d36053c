"""Tests for private key redaction. All keys are fake and grant no access."""

import json

import pytest
from deedbook.llm.secret_scan.scan import redact_secrets
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents

KEY_BODY_LINES = "MadeUp+/" * 8, "NotAKey0" * 8, "QQ=="


def build_pem_block(label: str, *lines: str) -> str:
    return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])


PLAIN_PEM_KEY = build_pem_block("PRIVATE KEY", *KEY_BODY_LINES)
PRIVATE_KEY_EXAMPLES = {
    "plain": PLAIN_PEM_KEY,
    "in_json": json.dumps(PLAIN_PEM_KEY).strip('"'),
    "in_json_with_crlf": json.dumps(PLAIN_PEM_KEY.replace("\n", "\r\n")).strip('"'),
    "encrypted": build_pem_block(
        "RSA PRIVATE KEY",
        "Proc-Type: 4,ENCRYPTED",
        "DEK-Info: AES-128-CBC,00FF",
        "",
        *KEY_BODY_LINES,
    ),
    "openpgp": build_pem_block(
        "PGP PRIVATE KEY BLOCK", "Comment: a test", "", *KEY_BODY_LINES, "=AbCd"
    ),
    "cut_off": PLAIN_PEM_KEY[: PLAIN_PEM_KEY.index("\nQQ==")],
}


def test_fully_redacts_private_keys_and_preserves_public_keys(spark):
    public_key = build_pem_block("PUBLIC KEY", *KEY_BODY_LINES)
    docs = documents(
        spark,
        public_key,
        *(f"Use {key} to log in." for key in PRIVATE_KEY_EXAMPLES.values()),
    )
    redacted_rows = [("Use [REDACTED] to log in.",)] * len(PRIVATE_KEY_EXAMPLES)
    assert collect_sorted_rows(redact_secrets(docs), "text") == [
        (public_key,),
        *redacted_rows,
    ]
