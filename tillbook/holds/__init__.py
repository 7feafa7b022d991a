"""Held sales processing: releases, wait times, aging and reconciliation."""
