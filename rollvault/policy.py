"""Role-based access control: roles, permissions, role upgrade rules and disclosure thresholds."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ADMIN, INSTRUCTOR, TA, STUDENT, GUEST = ROLES = (
    "Admin",
    "Instructor",
    "TA",
    "Student",
    "Guest",
)
STAFF_ROLES = (ADMIN, INSTRUCTOR)
# Password-authenticated roles, in the order they are tried when a sign-in specifies no role.
MEMBER_ROLES = (ADMIN, INSTRUCTOR, TA, STUDENT)

DEFAULT_CLEARANCE = {ADMIN: 5, INSTRUCTOR: 3, TA: 2, STUDENT: 2, GUEST: 1}

# The roles that may call each operation. Everything else is denied.
READ_PERMISSIONS = {
    "user_context": ROLES,
    "my_profile": ROLES,
    "public_courses": ROLES,
    "student_profile": MEMBER_ROLES,
    "view_grades": (ADMIN, INSTRUCTOR, STUDENT),
    "view_attendance": MEMBER_ROLES,
    "account_profile": (ADMIN, TA),
    "list_users": (ADMIN,),
    "list_pending": (ADMIN,),
    "read_table": (),
}
WRITE_PERMISSIONS = {
    "record_attendance": (ADMIN, INSTRUCTOR, TA),
    "insert_grade": STAFF_ROLES,
    "publish_grade": STAFF_ROLES,
    "request_role": (TA, STUDENT),
    "approve_request": (ADMIN,),
    "deny_request": (ADMIN,),
    "edit_student": (ADMIN, STUDENT),
    "edit_own_profile": MEMBER_ROLES,
    "enroll_student": (ADMIN,),
    "delete_student": (ADMIN,),
    "delete_course": (ADMIN,),
    "delete_user": (ADMIN,),
    "delete_instructor": (ADMIN,),
}
PERMISSIONS = READ_PERMISSIONS | WRITE_PERMISSIONS

# Reads of the two tables that are classified as secret.
SECRET_READS = ("view_grades", "view_attendance")

PENDING, APPROVED, DENIED = REQUEST_STATUSES = ("Pending", "Approved", "Denied")
# The roles an account may request, keyed by its current role.
ALLOWED_ROLE_UPGRADES = {STUDENT: (TA, INSTRUCTOR, ADMIN), TA: (INSTRUCTOR, ADMIN)}
MIN_REASON_LENGTH = 5

# A published statistic must aggregate at least this many rows.
MIN_GROUP_SIZE = 3


class AccessDenied(PermissionError):
    """Raised when the caller is not authorized to run a read."""


@dataclass(frozen=True)
class Principal:
    """The identity a read runs as. A principal without a clearance cannot read rows with a security label."""

    role: str | None
    clearance: int | None
    user_id: int | None = None
    student_id: int | None = None

    def require(self, roles: Collection[str]) -> None:
        """Raise :class:`AccessDenied` unless the principal has one of ``roles``."""
        if self.role not in roles:
            raise AccessDenied(
                f"role {self.role!r} is refused; this needs one of {', '.join(roles)}"
            )


DEFAULT_ADMIN = Principal(ADMIN, DEFAULT_CLEARANCE[ADMIN])
DEFAULT_INSTRUCTOR = Principal(INSTRUCTOR, DEFAULT_CLEARANCE[INSTRUCTOR])
ANONYMOUS = Principal(GUEST, DEFAULT_CLEARANCE[GUEST])


def is_permitted(
    role: Column,
    operation: Column,
    permissions: dict[str, tuple[str, ...]] = PERMISSIONS,
) -> Column:
    """Return whether ``role`` may call ``operation``. Matching is exact, and a null in either denies access."""
    is_allowed = F.lit(False)
    for role_name in ROLES:
        allowed_operations = [
            op for op, roles in permissions.items() if role_name in roles
        ]
        is_allowed |= (role == role_name) & operation.isin(allowed_operations)
    return is_allowed.eqNullSafe(True)
