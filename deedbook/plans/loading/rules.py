"""Configuration options for the different load types."""

from dataclasses import dataclass
from enum import Enum

from deedbook.functions.keys import MIN_OUTCODE_LENGTH
from deedbook.operators.cleaning import Region


class LookupScope(str, Enum):
    """Which stored properties a sale may be matched with."""

    # Match any property with the same key, so it keeps its ID when its full postcode changes.
    KEY = "key"
    # Match only properties whose full postcode occurs somewhere in the batch.
    POSTCODE = "postcode"
    # Skip the lookup and treat every key as a new property.
    NONE = "none"


class NumberingStart(str, Enum):
    """Where the sequence numbers for an outcode's new property IDs start."""

    # Start after both the counter and the highest stored ID, so that no ID is issued twice.
    HIGH_MARK = "high-mark"
    # Start after the counter, trusting it without reading the stored IDs.
    COUNTER = "counter"


class AddressSource(str, Enum):
    """Which sale supplies a new property's postcode, town, district and county."""

    LAST_LINE = "last-line"
    NEWEST_SALE = "newest-sale"


@dataclass(frozen=True)
class LoadRules:
    """Settings for loading a batch of input lines.

    A new property needs an outcode of at least `min_outcode_length` characters; otherwise its
    sales are quarantined. `strict` rejects a batch with malformed lines instead of quarantining
    them. `file_by_file` loads several monthly files at once as if they had arrived sequentially.
    """

    region: Region = Region()
    lookup: LookupScope = LookupScope.KEY
    number_after: NumberingStart = NumberingStart.HIGH_MARK
    address_from: AddressSource = AddressSource.LAST_LINE
    min_outcode_length: int = MIN_OUTCODE_LENGTH
    strict: bool = False
    file_by_file: bool = False
