"""Plenary sittings and their roll calls: sessions, group tallies, individual marks and attendance metrics."""
