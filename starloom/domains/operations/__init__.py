"""Service log analytics: SLOs and error budgets, job queues, error spikes and the audit trail."""
