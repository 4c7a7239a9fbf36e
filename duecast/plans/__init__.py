"""Debt collection business logic, as DataFrame transformations of conformed portfolio tables."""
