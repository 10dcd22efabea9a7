"""Run configuration for the finance sync jobs.

Every business constant the jobs depend on lives here, so that a deployment
changes behaviour by building another ``SyncConfig`` rather than by editing
code. The defaults describe the sample deployment the bundled tests run
against; credentials and endpoints must be replaced in production.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from decimal import Decimal


@dataclasses.dataclass(frozen=True)
class SyncConfig:
    # Settlement org codes whose bank lines may be sent, with the account
    # category the workflow system expects for each ("zhmc01" field).
    org_categories: tuple[tuple[str, str], ...] = (("108", "1"), ("102", "2"), ("104", "3"))
    # Counterparty names whose bank lines are excluded from automatic sending.
    excluded_names: tuple[str, ...] = ("Quillmere Pharma Holdings",)
    # Claims citing a bank line dated before this instant are never pooled.
    claim_cutoff: dt.datetime = dt.datetime(2026, 6, 15)
    # A batch is complete when |sum(claimed) - bank_amount| <= tolerance.
    tolerance: Decimal = Decimal("0.01")
    # Source type of receipt links created from payment claims.
    claim_src_type: str = "CLAIM"
    # Locale of master-data names (2052 = simplified Chinese).
    locale: int = 2052
    # Workflow endpoints that advance a bill's approval, by bill kind.
    payment_endpoint: str = "https://oa.example.test/pay/skipNode"
    refund_endpoint: str = "https://oa.example.test/flow/skipNode"
    # Credentials and operator used to sign collection records.
    system_id: str = "erp-test"
    password: str = "pw-test"
    operator: str = "1000001"
    # Clock of the run; None means "now". Pin it for reproducible output.
    as_of: dt.datetime | None = dt.datetime(2026, 10, 1, 8, 0, 0)
    # Upper bound on rows of a side that may be broadcast to every executor.
    broadcast_max_rows: int = 200_000
    # True when the bank table holds one row per txn_id (for example the output
    # of upsert_bank_txn); the jobs then skip the shuffle that drops copies.
    inputs_unique: bool = False

    @property
    def allowed_org_codes(self) -> tuple[str, ...]:
        return tuple(code for code, _ in self.org_categories)

    @property
    def run_time(self) -> dt.datetime:
        return self.as_of or dt.datetime.now().replace(microsecond=0)

    def replace(self, **changes) -> "SyncConfig":
        return dataclasses.replace(self, **changes)

    @classmethod
    def from_json(cls, text: str) -> "SyncConfig":
        """Build a config from a JSON object; absent keys keep their defaults."""
        raw = json.loads(text)
        fields = {f.name: f for f in dataclasses.fields(cls)}
        values = {}
        for key, value in raw.items():
            if key not in fields:
                raise KeyError(f"unknown config key {key!r}")
            if key in ("claim_cutoff", "as_of") and value is not None:
                value = dt.datetime.fromisoformat(value)
            elif key == "tolerance":
                value = Decimal(str(value))
            elif key == "org_categories":
                value = tuple((str(a), str(b)) for a, b in value)
            elif key == "excluded_names":
                value = tuple(value)
            values[key] = value
        return cls(**values)


DEFAULT_CONFIG = SyncConfig()
