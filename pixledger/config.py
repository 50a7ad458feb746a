"""Profiles and fixed values shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# Provenance written on every record and run row.
PIPELINE_VERSION = "0.2.0"
COMPACT_METHOD = "local_batch_cli"
AUDIT_METHOD = "modular_batch_cli"

# The only accepted manifest header, field by field.
MANIFEST_FIELDS = ("filename", "label")

# Size every image is expected to have unless a job says otherwise (width, height).
DEFAULT_SIZE = (28, 28)

# Valid label range, inclusive.
LABEL_MIN, LABEL_MAX = 0, 9

# Run and batch states.
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
COMPLETED_WITH_FAILURES = "COMPLETED_WITH_FAILURES"
SKIPPED = "SKIPPED_ALREADY_PROCESSED"
FAILED = "FAILED"
FINISHED_STATES = (COMPLETED, COMPLETED_WITH_FAILURES)


@dataclass(frozen=True)
class Profile:
    """How records are judged and stored.

    ``compact`` keeps a list of reason codes per record and stores passing bytes only;
    ``audit`` emits eight check events per record and stores every existing file.
    """

    name: str
    ingestion_method: str
    expected_size: tuple[int, int] = DEFAULT_SIZE

    @property
    def is_audit(self) -> bool:
        return self.name == "audit"

    def with_size(self, width: int | None, height: int | None) -> "Profile":
        """Audit jobs may check another size; compact always checks the default size."""
        if not self.is_audit:
            return self
        w = DEFAULT_SIZE[0] if width is None else int(width)
        h = DEFAULT_SIZE[1] if height is None else int(height)
        return Profile(self.name, self.ingestion_method, (w, h))


COMPACT = Profile("compact", COMPACT_METHOD)
AUDIT = Profile("audit", AUDIT_METHOD)


def profile_named(name: str) -> Profile:
    if name == "compact":
        return COMPACT
    if name == "audit":
        return AUDIT
    raise ValueError(f"unknown profile {name!r}; expected 'compact' or 'audit'")
