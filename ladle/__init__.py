"""ladle: a PySpark warehouse for a food-delivery business.

It stages relational tables, event logs, document collections and paged
feeds; shapes them into type-1 and type-2 dimensions and an order-line sales
fact; and publishes exact-decimal financial marts (daily restaurant
settlement and a monthly courier payout ledger).  Every job is a DataFrame
plan that Spark distributes; only scalar cursors ever reach the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
