"""Batch jobs and reports, with one subpackage per functional area."""
