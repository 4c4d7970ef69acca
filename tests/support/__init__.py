"""Shared test utilities: assertions, test data builders and slow but simple reference implementations."""
