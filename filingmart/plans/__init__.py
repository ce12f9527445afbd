"""Whole jobs composed from the operators: refresh, ad-hoc SQL, templates."""
