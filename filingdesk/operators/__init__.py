"""DataFrame transformations.

``cleaning``, ``invoices``, ``groups``, ``audit``, ``report``, ``export`` and ``preview`` are the
steps of the filing report. ``joins``, ``slices``, ``windows`` and ``components`` handle data skew
for those steps and the other jobs, so that a hot key's rows never all end up in a single task.
"""
