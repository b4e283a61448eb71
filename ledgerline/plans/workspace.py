"""Where jobs write: a fresh run folder under the session's shared checkpoint directory."""

from __future__ import annotations

from ledgerline.staging import run_folder

__all__ = ["run_folder"]
