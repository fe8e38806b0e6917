"""The sales report and related analyses, organized by subject area."""
