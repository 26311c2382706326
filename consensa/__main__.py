from consensa.cli import main

raise SystemExit(main())
