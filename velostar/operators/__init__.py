"""DataFrame-to-DataFrame operators of the warehouse load: cleaning, keys, dimensions, the
fact and the audits."""
