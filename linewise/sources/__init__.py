"""Readers that turn raw lines into typed tables, and writers for job outputs."""
