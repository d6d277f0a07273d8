"""Refresh jobs that write the lake day by day."""
