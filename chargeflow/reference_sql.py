"""DuckDB statements that state what the reports return, used to test the Spark plans.

Each ``<report>.sql`` file lies beside the module that builds the report.
``{decoded}`` in a statement stands for the shared event definitions in
``plans/decoded_events.sql``.  Streaming jobs whose final tables equal a
batch report are checked against that report's statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "plans", _HERE / "streaming"]
_PREFIX = _HERE / "plans" / "decoded_events.sql"

# Streaming jobs and the batch report their final table must equal.
FINAL_TABLE_OF = {
    "notify_hourly_amount_job": "amount_by_hour",
    "resume_after_stop": "amount_by_hour",
    "request_minute_totals_job": "requests_by_province_minute",
    "upsert_sink_replay": "requests_by_province_minute",
    "recharge_running_totals_job": "recharge_totals",
    "payment_daily_totals_job": "payments_by_day",
    "notification_metrics_job": "success_rate_by_province",
    "request_metrics_job": "request_failure_rate_by_province",
}


def reference_sql() -> dict[str, str]:
    """Report name to DuckDB SQL over views named like the landed tables."""
    prefix = "\n".join(line for line in _PREFIX.read_text().splitlines() if not line.startswith("--"))
    out = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            if path == _PREFIX:
                continue
            out[path.stem] = path.read_text().replace("{decoded}", prefix)
    for job, report in FINAL_TABLE_OF.items():
        out[job] = out[report]
    return out
