"""What the published models and their columns hold, as stored in the catalog."""

from __future__ import annotations

MODEL_DESCRIPTIONS = {
    "stg_regions": "Regions of the world, with the columns renamed.",
    "stg_nations": "Nations and the region of each, with the columns renamed.",
    "stg_customers": "Customers as delivered, with the columns renamed.",
    "stg_orders": "Orders as delivered, repeated rows included, with the columns renamed.",
    "stg_line_items": "Order lines as delivered, repeated rows included, with the columns renamed.",
    "stg_suppliers": "Suppliers as delivered, with the columns renamed.",
    "stg_parts": "Parts as delivered, with the columns renamed.",
    "stg_part_suppliers": "Offers of parts by suppliers, with the columns renamed.",
    "order_summary": "One row per order that has lines, with its customer, geography and line totals.",
    "revenue_by_region": "Customers, orders and net revenue per region and nation.",
    "customer_lifetime_value": "Spend, order span and variety per customer, customers without orders included.",
    "supplier_performance": "Volume, revenue and supply cost per supplier, over lines that match an offer.",
    "shipping_analysis": "Transit times, late rate and return rate per ship mode and customer geography.",
    "part_pricing_analysis": "Price, cost, margin, stock and sales per part category, unsold offers included.",
}

# Measures whose name alone does not say how they are taken.
_MEASURES = {
    "gross_revenue": "Sum of extended prices, before discount and tax",
    "net_revenue": "Sum of extended prices after discount",
    "lifetime_net_revenue": "Sum of extended prices after discount, over all orders of the customer",
    "total_net_revenue": "Sum of extended prices after discount; 0 when nothing sold",
    "total_with_tax": "Sum of extended prices after discount, tax included",
    "total_revenue": "Sum of extended prices, before discount",
    "avg_order_value": "Mean order total over order lines, so that an order counts once per line",
    "revenue_per_order": "Net revenue divided by the number of orders",
    "avg_supply_cost": "Mean supply cost over matching order lines",
    "avg_margin": "Mean of retail price less supply cost, over matching order lines",
    "avg_delivery_days": "Mean days from shipping to receipt",
    "avg_receipt_vs_commit_days": "Mean days from the committed date to receipt; negative when early",
    "avg_days_to_ship": "Mean days from order to shipping",
    "late_deliveries": "Lines received after their committed date",
    "late_delivery_rate": "Share of lines received after their committed date",
    "returned_items": "Lines that were returned",
    "return_rate": "Share of lines that were returned",
    "total_available_quantity": "Stock of the matching offer, summed over order lines",
    "total_available_inventory": "Stock of the offers, each counted once per matching order line",
}


def column_description(column: str) -> str:
    """What a column holds: the stored text of a measure, else its name in words."""
    return _MEASURES.get(column) or column.replace("_", " ").capitalize().replace(" id", " key")
