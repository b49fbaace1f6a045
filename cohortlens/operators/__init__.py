"""DataFrame operators shared by the analyses: cohort definitions, links, roll-ups and audits."""
