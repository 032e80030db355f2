"""Business constants used in the extracts, and configuration options for the reports."""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

# Invoice amounts include VAT; returns, orders and prices are multiplied by this factor.
VAT_FACTOR = Decimal("1.12")

# Labels as they appear in the distribution system's extracts.
TAX_ITEM = "ITM_SALES_TAX"
INVOICED = "Invoiced"
CANCELLED = "Cancelled"
CUSTOMER_RETURN = "CUSTOMER_RETURN"
GOOD_STOCK = "FG"
BAD_STOCK = "BO"
VIRTUAL_FACILITY = "Virtual"
DEALER_CLASS = "BEV Dealer"
VAN_CHANNEL = "VAN(EXTRUCK)"
ACTIVE = "Active/Approved"
BLOCKED = "Blocked/On hold"
AWAITING_APPROVAL = "Approval On Hold"
RETIRED_MARKER = "_old"
CASE = "Case"
SUBCASE = "Subcase"
PIECE = "Piece"


@dataclass(frozen=True)
class Rules:
    """Business rules that vary by distributor and run type.

    Attributes:
        distributor: Name shown on every row of the sales reports.
        file_prefix: File name prefix for exported workbooks.
        house_accounts: Customers assigned to ``house_group`` regardless of their class.
        house_group: Account group of the distributor's own accounts.
        product_scope: Text that identifies the distributor's own SKUs. The sellout report is
            filtered to those SKUs, or includes every product if this is ``None``.
        customer_version: Which record to keep when deduplicating the customer master:
            ``raw_first``, ``earliest`` or ``latest``.
        exclude_listed: Drop the lines on the month's exclusion list (``wrong_lines``).
        fold_retired: Map retired SKUs to their current SKU for display and pricing.
        parse_facilities: Search for the stock type within a return's facility name. Otherwise the
            name must match a stock type exactly.
        document_names: Use the customer name from the document instead of the account.
        single_price: Use one case price per SKU, even if it is listed under multiple names.
    """

    distributor: str = "Demo Distributor"
    file_prefix: str = "Demo"
    house_accounts: tuple[str, ...] = ("C5", "C6", "C7", "C8")
    house_group: str = "H ACCT"
    product_scope: str | None = "KNE"
    customer_version: str = "raw_first"
    exclude_listed: bool = True
    fold_retired: bool = True
    parse_facilities: bool = True
    document_names: bool = False
    single_price: bool = False

    def uncorrected(self) -> Rules:
        """Return a copy without manual corrections (exclusion lists and retired SKU mapping)."""
        return replace(self, exclude_listed=False, fold_retired=False)

    def plain(self) -> Rules:
        """Return a copy that uses document values as is, with one price per product."""
        return replace(
            self.uncorrected(),
            parse_facilities=False,
            document_names=True,
            single_price=True,
        )


DEFAULT_RULES = Rules()
