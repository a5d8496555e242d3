"""Shared folders, resumable stages and transactional tables."""
