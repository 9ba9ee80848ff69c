"""Business parameters for the monthly run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum

INSTITUTION_ID_LENGTH = 8


class RenegotiationMode(StrEnum):
    """Where the id of a new agreement is reported."""

    OPERATION_ID = "operation-id"
    INFO_ELEMENT = "info-element"


@dataclass(frozen=True)
class AccountPolicy:
    """Status and days-past-due rules that block a card account, and the modality excluded for blocked accounts.

    With ``zero_fill``, account numbers match across sources regardless of leading zeros.
    """

    blocking_statuses: tuple[str, ...] = (
        "B",
        "H",
        "I",
        "J",
        "L",
        "M",
        "Q",
        "S",
        "U",
        "X",
        "Y",
    )
    tolerated_days_late: int = 5
    blocked_modality: str = "1904"
    zero_fill: bool = False


@dataclass(frozen=True)
class RenegotiationPolicy:
    """Rules for selecting active agreements and reporting their operations.

    Set ``as_of`` explicitly for reproducible runs. Only agreements updated within the ``window_days``
    lookback from that date, or later, are included.
    """

    as_of: date = field(default_factory=date.today)
    window_days: int = 65
    organisation: int = 212
    id_prefix: str = "0951641902991"
    mode: RenegotiationMode = RenegotiationMode.OPERATION_ID


@dataclass(frozen=True)
class Institution:
    """The institution that takes over the continuing operations and reports them as its own.

    Unset contact fields fall back to the values in the source file header.
    """

    tax_id: str = "09516419"
    postal_code: str = "05317020"
    contact_name: str | None = None
    contact_email: str | None = None
    contact_phone: str | None = None

    def __post_init__(self) -> None:
        if len(self.id) < INSTITUTION_ID_LENGTH:
            raise ValueError(
                f"an institution id has {INSTITUTION_ID_LENGTH} characters: {self.tax_id!r}"
            )

    @property
    def id(self) -> str:
        """The root of the tax id, used in the header and as the prefix of every operation id."""
        return self.tax_id.strip()[:INSTITUTION_ID_LENGTH]


@dataclass(frozen=True)
class Settings:
    """All business parameters for a run."""

    accounts: AccountPolicy = field(default_factory=AccountPolicy)
    renegotiation: RenegotiationPolicy = field(default_factory=RenegotiationPolicy)
    institution: Institution = field(default_factory=Institution)
