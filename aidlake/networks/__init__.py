"""Network analysis of beneficiaries and measures linked by shared names, projects and recipients."""
