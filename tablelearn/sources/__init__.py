"""Readers that turn raw input into typed tables, quarantining what does not parse."""
