"""Readers, decoders and writers of the service's tables, messages and documents."""
