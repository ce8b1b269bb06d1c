"""Expected output of the reports that have no reference SQL."""

import re

from tests.brute_force import model


def link_duplicate_customers(data):
    clusters, customer_by_contact = {}, {}
    for row in data.exported["Customers"]:
        cluster = clusters[row["customer_id"]] = {row["customer_id"]}
        contacts = {
            "email": model.strip(row["email"] or "").lower(),
            "phone": re.sub("[^0-9]", "", row["phone"] or ""),
        }
        for contact in (contact for contact in contacts.items() if contact[1]):
            cluster |= clusters[
                customer_by_contact.setdefault(contact, row["customer_id"])
            ]
        clusters.update(dict.fromkeys(cluster, cluster))
    return [
        dict(customer_id=key, cluster_id=min(cluster), cluster_size=len(cluster))
        for key, cluster in clusters.items()
    ]
