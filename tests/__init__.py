"""Tests for the pawledger library."""
