"""Shared table operators: org scope, eligible copies, loans, labels, hold resolution, MARC parsing."""
