"""Batch jobs. Each writes tables and files with fixed names to an output directory and overwrites them on rerun."""
