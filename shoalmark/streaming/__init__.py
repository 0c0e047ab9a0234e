"""Streaming jobs that process uploads and revisions incrementally.

Each call processes the files that have arrived since the last call with the same ``output_dir``
and returns the up-to-date result. Uploads can arrive weeks late and must not be dropped, so no
stream uses a watermark.
"""
