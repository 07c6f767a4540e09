"""Plans that inject defects into the retail tables and analyze their impact."""
