"""Audited cleaning and reporting of retail invoice lines on Apache Spark."""

from tidytill.plans.cleaning import Cleaning
from tidytill.plans.editing import publish_edits, setting
from tidytill.plans.increments import clean_new_load, current_clean_lines
from tidytill.plans.options import CORRECTED, STANDARD, CleaningOptions
from tidytill.session import build_session
from tidytill.sources.tables import Table

__all__ = [
    "CORRECTED",
    "STANDARD",
    "Cleaning",
    "CleaningOptions",
    "Table",
    "build_session",
    "clean_new_load",
    "current_clean_lines",
    "publish_edits",
    "setting",
]
