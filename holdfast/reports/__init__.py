"""Audits and business reports over the five tables, implemented as DataFrame transformations."""
