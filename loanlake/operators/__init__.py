"""DataFrame-to-DataFrame steps: binding, cleaning, imputation, reports, per-loan views and audits."""
