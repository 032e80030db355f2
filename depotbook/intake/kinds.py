"""The kinds of spreadsheet submitted by depots and clerks, and their header mappings."""

from __future__ import annotations

from depotbook.sources.workbooks import SheetKind

INVOICE_EXTRACT = SheetKind(
    "invoice_extract",
    {
        "txn_date": "Invoice Date",
        "invoice_no": "Invoice number",
        "order_no": "SO Number",
        "employee_id": "Employee ID",
        "customer_code": "Sold To Customer Number",
        "document_customer_name": "Sold To Customer Name",
        "sku": "Product Code",
        "item_code": "Item Code",
        "sku_name": "Product/Item Description",
        "uom": "Product UOM",
        "quantity": "Quantity",
        "amount": "Total Item amount with Tax and Discount",
        "item_type": "Invoice Item Type",
    },
)

RECEIPTS = SheetKind(
    "receipts",
    {
        "delivery_no": "Delivery Note/ Invoice/ ASN",
        "status": "GRN Status",
        "confirmed_date": "GRN Confirmation Date",
    },
)

# Skip the four banner rows above the header and the sample row below it.
WRONG_LOG = SheetKind("wrong_log", header_row=5, first_data_row=7)
WRONG_KEY_HEADERS = {
    "invoice_key": "Invoice Filter",
    "return_key": "Customer Return Filter",
}

CLAIMS = SheetKind("claims")
PRICE_SHEETS = SheetKind("price_ref")

SHEET_KINDS = (INVOICE_EXTRACT, RECEIPTS, WRONG_LOG, CLAIMS, PRICE_SHEETS)
