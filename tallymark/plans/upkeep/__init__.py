"""Maintenance jobs that write a cleaned, repartitioned or archived log and plan migrations."""
