"""Structured Streaming jobs.

Each job stores its output and checkpoint under one ``root`` on shared storage. When restarted with
the same root, it resumes from the checkpoint without data loss or duplicates. No job uses a watermark,
because exports and changes may arrive weeks late and must still be processed.
"""
